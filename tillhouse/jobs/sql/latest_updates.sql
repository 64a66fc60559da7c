-- Each order's last exported update.
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY order_id) AS update_count,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
