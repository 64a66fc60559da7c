-- What becomes of each customer file.
-- uses: check_csv_files, customer_file_records, dim_customer
WITH committed AS (
    SELECT file_id, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, file_id) = 1
                    AND customer_id NOT IN (SELECT customer_id FROM dim_customer) AS is_new
    FROM customer_file_records WHERE NOT is_rolled_back
)
SELECT file_id,
       CASE WHEN status != 'ok' THEN 'refused'
            WHEN file_id IN (SELECT file_id FROM customer_file_records WHERE is_rolled_back) THEN 'rolled_back'
            ELSE 'committed' END AS outcome,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
FROM check_csv_files LEFT JOIN committed USING (file_id)
WHERE dataset = 'customers'
GROUP BY file_id, status
