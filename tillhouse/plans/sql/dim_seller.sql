-- One cleaned row per seller, linked to its place.
-- uses: cleaned_spellings, dim_geolocation
SELECT seller_id, seller_zip_code_prefix, c.name AS seller_city, s.code AS seller_state,
       g.zip_code_prefix AS geolocation_zip
FROM raw_sellers
LEFT JOIN cleaned_spellings c ON c.raw = seller_city
LEFT JOIN cleaned_spellings s ON s.raw = seller_state
LEFT JOIN dim_geolocation g ON g.zip_code_prefix = seller_zip_code_prefix
    AND g.city IS NOT DISTINCT FROM c.name AND g.state IS NOT DISTINCT FROM s.code
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
