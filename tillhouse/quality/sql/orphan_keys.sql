-- Keys without a parent.
WITH found(child_table, child_column, parent_table, missing_keys, examples) AS (
    SELECT 'raw_orders', 'customer_id', 'raw_customers', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT customer_id AS k FROM raw_orders
          EXCEPT SELECT customer_id FROM raw_customers)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', 'raw_orders', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT order_id AS k FROM raw_order_items
          EXCEPT SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', 'raw_products', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT product_id AS k FROM raw_order_items
          EXCEPT SELECT product_id FROM raw_products)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', 'raw_sellers', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT seller_id AS k FROM raw_order_items
          EXCEPT SELECT seller_id FROM raw_sellers)
    UNION ALL
    SELECT 'raw_order_payments', 'order_id', 'raw_orders', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT order_id AS k FROM raw_order_payments
          EXCEPT SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', 'raw_orders', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT order_id AS k FROM raw_order_reviews
          EXCEPT SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix', 'raw_geolocation', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT customer_zip_code_prefix AS k FROM raw_customers
          EXCEPT SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix', 'raw_geolocation', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT seller_zip_code_prefix AS k FROM raw_sellers
          EXCEPT SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    UNION ALL
    SELECT 'raw_products', 'product_category_name', 'raw_category_translation', count(k), min(k, 5)::VARCHAR[]
    FROM (SELECT product_category_name AS k FROM raw_products
          EXCEPT SELECT product_category_name FROM raw_category_translation)
)
SELECT * REPLACE (coalesce(examples, []) AS examples) FROM found
