-- The latest state of each order.
-- uses: latest_updates
SELECT order_id, update_id, exported_at, order_status, order_delivered_customer_date, order_estimated_delivery_date,
       is_late, update_count
FROM latest_updates
