-- The ten largest states.
-- uses: state_figures
SELECT customer_state, COLUMNS('_revenue$'), total_orders, average_order_value, average_review_score,
       late_delivery_rate, average_delivery_days
FROM state_figures
ORDER BY total_revenue DESC, customer_state
LIMIT 10
