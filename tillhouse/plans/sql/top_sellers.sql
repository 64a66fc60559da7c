-- The ten largest sellers.
-- uses: vw_seller_performance
SELECT COLUMNS('^seller_'), total_revenue, total_orders, average_order_value, late_delivery_rate,
       average_delivery_days, average_review_score
FROM vw_seller_performance
ORDER BY total_revenue DESC, seller_id
LIMIT 10
