-- The first record of each customer in each acceptable file, and whether its file breaks a rule.
-- uses: landed_records
WITH firsts AS (
    SELECT file_id, received_at, texts[1] AS customer_id, texts[2] AS customer_unique_id,
           integers[3] AS customer_zip_code_prefix,
           regexp_replace(texts[4], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS city,
           upper(regexp_replace(texts[5], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS customer_state
    FROM landed_records WHERE dataset = 'customers'
    QUALIFY row_number() OVER (PARTITION BY file_id, texts[1] ORDER BY record_no) = 1
)
SELECT * EXCLUDE (city),
       translate(replace(strip_accents(lower(city)), 'ﬁ', 'fi'), 'ºª' || chr(160), 'oa ') AS customer_city,
       count(*) FILTER (customer_id IS NULL OR customer_unique_id IS NULL OR length(customer_state) > 2)
           OVER (PARTITION BY file_id) > 0 AS is_rolled_back
FROM firsts
