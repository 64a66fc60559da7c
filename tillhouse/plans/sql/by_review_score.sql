-- Figures by review score.
-- uses: vw_customer_satisfaction
SELECT * EXCLUDE (total_order_items, product_revenue, freight_revenue) FROM vw_customer_satisfaction ORDER BY 1
