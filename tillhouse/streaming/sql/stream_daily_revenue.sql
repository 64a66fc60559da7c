-- Revenue and orders per purchase day.
-- uses: fact_order_items
SELECT order_purchase_timestamp::DATE AS purchase_date,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM fact_order_items
GROUP BY ALL
