-- One cleaned row per customer, linked to its place.
-- uses: cleaned_spellings, dim_geolocation
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, c.name AS customer_city, s.code AS customer_state,
       g.zip_code_prefix AS geolocation_zip
FROM raw_customers
LEFT JOIN cleaned_spellings c ON c.raw = customer_city
LEFT JOIN cleaned_spellings s ON s.raw = customer_state
LEFT JOIN dim_geolocation g ON g.zip_code_prefix = customer_zip_code_prefix
    AND g.city IS NOT DISTINCT FROM c.name AND g.state IS NOT DISTINCT FROM s.code
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
