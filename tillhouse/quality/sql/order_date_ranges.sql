-- The range of each order timestamp.
WITH ranges(column_name, earliest, latest, missing_count) AS (
    SELECT 'order_purchase_timestamp', min(t), max(t), count(*) - count(t)
    FROM (SELECT order_purchase_timestamp AS t FROM raw_orders)
    UNION ALL
    SELECT 'order_approved_at', min(t), max(t), count(*) - count(t)
    FROM (SELECT order_approved_at AS t FROM raw_orders)
    UNION ALL
    SELECT 'order_delivered_carrier_date', min(t), max(t), count(*) - count(t)
    FROM (SELECT order_delivered_carrier_date AS t FROM raw_orders)
    UNION ALL
    SELECT 'order_delivered_customer_date', min(t), max(t), count(*) - count(t)
    FROM (SELECT order_delivered_customer_date AS t FROM raw_orders)
    UNION ALL
    SELECT 'order_estimated_delivery_date', min(t), max(t), count(*) - count(t)
    FROM (SELECT order_estimated_delivery_date AS t FROM raw_orders)
)
SELECT * FROM ranges
