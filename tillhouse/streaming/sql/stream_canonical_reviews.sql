-- The streamed reviews equal the batch ones.
-- uses: dim_review
SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp, review_count FROM dim_review
