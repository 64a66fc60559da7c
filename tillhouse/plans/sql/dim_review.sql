-- One canonical review per order.
SELECT order_id, review_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp,
       (review_answer_timestamp::DATE - review_creation_date::DATE)::INT
           - (review_answer_timestamp::TIME < review_creation_date::TIME)::INT AS review_response_days,
       count(*) OVER (PARTITION BY order_id) AS review_count, true AS is_canonical_review
FROM raw_order_reviews
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_creation_date DESC, review_id, line_no) = 1
