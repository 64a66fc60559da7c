-- Late and overdue orders per export day.
SELECT exported_at::DATE AS export_date, count(DISTINCT update_id) AS update_count,
       count(DISTINCT order_id) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       count(DISTINCT order_id) FILTER (
           order_delivered_customer_date IS NULL AND exported_at > order_estimated_delivery_date) AS overdue_orders
FROM order_updates
WHERE exported_at IS NOT NULL AND order_id IS NOT NULL
GROUP BY 1
