-- The ten months with the highest late rate.
-- uses: vw_delivery_performance
SELECT month_start_date,
       * EXCLUDE (month_start_date, month_name, total_order_items, average_estimated_delivery_days, total_revenue)
FROM vw_delivery_performance
WHERE order_status = 'delivered'
ORDER BY late_delivery_rate DESC, total_orders DESC, month_start_date
LIMIT 10
