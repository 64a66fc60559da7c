-- The distributions of statuses and payment types.
SELECT 'order_status' AS column_name, order_status AS raw_value, count(*) AS row_count FROM raw_orders GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM raw_order_payments GROUP BY 2
