-- Each spelling of a city, state or payment type, as a cleaned name and as a cleaned code.
-- DuckDB has no NFKD, so the compatibility characters of Portuguese text are replaced one by one.
WITH spellings AS (
    SELECT unnest([customer_city, customer_state]) AS raw FROM raw_customers
    UNION SELECT unnest([seller_city, seller_state]) FROM raw_sellers
    UNION SELECT unnest([geolocation_city, geolocation_state]) FROM raw_geolocation
    UNION SELECT payment_type FROM raw_order_payments
), stripped AS (
    SELECT raw, regexp_replace(raw, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS text FROM spellings
)
SELECT raw,
       translate(replace(strip_accents(lower(text)), 'ﬁ', 'fi'), 'ºª' || chr(160), 'oa ') AS name,
       upper(text) AS code
FROM stripped
