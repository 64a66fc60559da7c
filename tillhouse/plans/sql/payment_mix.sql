-- The ways of paying.
-- uses: vw_payment_analysis
SELECT primary_payment_type, total_orders, COLUMNS('_revenue$|^average_|_rate$')
FROM vw_payment_analysis
ORDER BY total_revenue DESC
