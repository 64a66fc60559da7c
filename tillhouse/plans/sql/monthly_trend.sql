-- The trend by purchase month.
-- uses: vw_monthly_revenue
SELECT month_start_date, year, month, total_revenue, total_orders, average_order_value FROM vw_monthly_revenue
ORDER BY 1
