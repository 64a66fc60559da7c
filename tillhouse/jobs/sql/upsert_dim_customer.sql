-- The customers after all committed files.
-- uses: customer_file_records, dim_customer, dim_geolocation
WITH versions AS (
    SELECT * EXCLUDE (geolocation_zip), 0 AS phase, TIMESTAMP '2023-04-01' AS received_at FROM dim_customer
    UNION ALL BY NAME
    SELECT *, 1 AS phase FROM customer_file_records WHERE NOT is_rolled_back
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       g.zip_code_prefix AS geolocation_zip,
       first_value(received_at) OVER (PARTITION BY customer_id ORDER BY phase, received_at) AS created_at,
       received_at AS updated_at
FROM versions
LEFT JOIN dim_geolocation g ON g.zip_code_prefix = customer_zip_code_prefix
    AND g.city IS NOT DISTINCT FROM customer_city AND g.state IS NOT DISTINCT FROM customer_state
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY phase DESC, received_at DESC, file_id DESC) = 1
