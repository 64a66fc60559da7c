-- Typed review records.
-- uses: landed_records
SELECT file_id, record_no, texts[1] AS review_id, texts[2] AS order_id,
       try_cast(integers[3] AS SMALLINT) AS review_score, texts[4] AS review_comment_title,
       texts[5] AS review_comment_message, times[6] AS review_creation_date, times[7] AS review_answer_timestamp
FROM landed_records
WHERE dataset = 'order_reviews'
