-- The rows of each core dimension.
-- uses: dim_date, dim_geolocation, dim_customer, dim_product, dim_seller, dim_payment_summary, dim_review
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_geolocation', count(*) FROM dim_geolocation
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_payment_summary', count(*) FROM dim_payment_summary
UNION ALL SELECT 'dim_review', count(*) FROM dim_review
