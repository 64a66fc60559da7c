-- What each lookup gives, by making it.
WITH made(left_table, right_table, repeated_keys, left_rows, unmatched_rows, result_rows) AS (
    SELECT 'raw_order_items', 'raw_orders',
           (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1)),
           (SELECT count(*) FROM raw_order_items), count(*) - count(r.order_id), count(*)
    FROM raw_order_items l LEFT JOIN raw_orders r ON l.order_id = r.order_id
    UNION ALL
    SELECT 'raw_order_items', 'order_updates',
           (SELECT count(*) FROM (SELECT 1 FROM order_updates GROUP BY order_id HAVING count(order_id) > 1)),
           (SELECT count(*) FROM raw_order_items), count(*) - count(r.order_id), count(*)
    FROM raw_order_items l LEFT JOIN order_updates r ON l.order_id = r.order_id
    UNION ALL
    SELECT 'raw_order_items', 'raw_products',
           (SELECT count(*) FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(product_id) > 1)),
           (SELECT count(*) FROM raw_order_items), count(*) - count(r.product_id), count(*)
    FROM raw_order_items l LEFT JOIN raw_products r ON l.product_id = r.product_id
    UNION ALL
    SELECT 'raw_order_items', 'raw_sellers',
           (SELECT count(*) FROM (SELECT 1 FROM raw_sellers GROUP BY seller_id HAVING count(seller_id) > 1)),
           (SELECT count(*) FROM raw_order_items), count(*) - count(r.seller_id), count(*)
    FROM raw_order_items l LEFT JOIN raw_sellers r ON l.seller_id = r.seller_id
    UNION ALL
    SELECT 'raw_orders', 'raw_customers',
           (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1)),
           (SELECT count(*) FROM raw_orders), count(*) - count(r.customer_id), count(*)
    FROM raw_orders l LEFT JOIN raw_customers r ON l.customer_id = r.customer_id
)
SELECT left_table, right_table, repeated_keys, repeated_keys = 0 AS many_to_one, left_rows, unmatched_rows, result_rows
FROM made
