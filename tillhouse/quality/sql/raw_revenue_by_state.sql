-- Uncleaned revenue per raw state.
SELECT customer_state, coalesce(sum(price + freight_value), 0) AS total_revenue
FROM raw_order_items LEFT JOIN raw_orders USING (order_id) LEFT JOIN raw_customers USING (customer_id)
GROUP BY 1
ORDER BY 2 DESC, 1
