-- The nine approved metrics.
-- uses: vw_sales_overview
SELECT * EXCLUDE (total_order_items) FROM vw_sales_overview
