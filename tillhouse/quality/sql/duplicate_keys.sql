-- Surplus rows under each business key.
WITH counted(check_name, all_rows, distinct_keys, repeated_keys) AS (
    SELECT 'orders', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id)
    UNION ALL
    SELECT 'order_items', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_order_items GROUP BY order_id, order_item_id)
    UNION ALL
    SELECT 'payments', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_order_payments GROUP BY order_id, payment_sequential)
    UNION ALL
    SELECT 'reviews', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_order_reviews GROUP BY review_id)
    UNION ALL
    SELECT 'reviews_per_order', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_order_reviews GROUP BY order_id)
    UNION ALL
    SELECT 'customers', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id)
    UNION ALL
    SELECT 'sellers', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_sellers GROUP BY seller_id)
    UNION ALL
    SELECT 'products', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_products GROUP BY product_id)
    UNION ALL
    SELECT 'geolocation_rows', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_geolocation
          GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
    UNION ALL
    SELECT 'geolocation_places', sum(n), count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM raw_geolocation
          GROUP BY geolocation_zip_code_prefix, geolocation_city, geolocation_state)
)
SELECT check_name, coalesce(all_rows, 0)::BIGINT AS row_count, row_count - distinct_keys AS surplus_rows, repeated_keys
FROM counted
