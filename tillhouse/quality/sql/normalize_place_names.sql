-- What each spelling of a place becomes.
-- uses: cleaned_spellings
WITH pooled(raw_city, raw_state) AS (
    SELECT customer_city, customer_state FROM raw_customers
    UNION ALL SELECT seller_city, seller_state FROM raw_sellers
    UNION ALL SELECT geolocation_city, geolocation_state FROM raw_geolocation
)
SELECT raw_city, raw_state, c.name AS city, s.code AS state, count(*) AS row_count
FROM pooled LEFT JOIN cleaned_spellings c ON c.raw = raw_city LEFT JOIN cleaned_spellings s ON s.raw = raw_state
GROUP BY ALL
