-- Daily figures of the latest purchase month.
-- uses: fact_order_items
SELECT order_purchase_timestamp::DATE AS purchase_date, isodow(order_purchase_timestamp) > 5 AS is_weekend,
       sum(total_item_value) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM fact_order_items
WHERE order_purchase_timestamp >= (SELECT date_trunc('month', max(order_purchase_timestamp)) FROM fact_order_items)
GROUP BY ALL
