-- The rows and the revenue of each view.
-- uses: vw_sales_overview, vw_monthly_revenue, vw_product_category_performance, vw_seller_performance
-- uses: vw_delivery_performance, vw_customer_satisfaction, vw_payment_analysis, vw_geographic_revenue
-- uses: vw_product_category_intelligence, vw_geographic_intelligence, vw_delivery_intelligence
SELECT 'vw_sales_overview' AS view_name, count(*) AS row_count, sum(total_revenue) AS total_revenue
FROM vw_sales_overview
UNION ALL SELECT 'vw_monthly_revenue', count(*), sum(total_revenue) FROM vw_monthly_revenue
UNION ALL SELECT 'vw_product_category_performance', count(*), sum(total_revenue) FROM vw_product_category_performance
UNION ALL SELECT 'vw_seller_performance', count(*), sum(total_revenue) FROM vw_seller_performance
UNION ALL SELECT 'vw_delivery_performance', count(*), sum(total_revenue) FROM vw_delivery_performance
UNION ALL SELECT 'vw_customer_satisfaction', count(*), sum(total_revenue) FROM vw_customer_satisfaction
UNION ALL SELECT 'vw_payment_analysis', count(*), sum(total_revenue) FROM vw_payment_analysis
UNION ALL SELECT 'vw_geographic_revenue', count(*), sum(total_revenue) FROM vw_geographic_revenue
UNION ALL SELECT 'vw_product_category_intelligence', count(*), sum(total_revenue) FROM vw_product_category_intelligence
UNION ALL SELECT 'vw_geographic_intelligence', count(*), sum(total_revenue) FROM vw_geographic_intelligence
UNION ALL SELECT 'vw_delivery_intelligence', count(*), NULL FROM vw_delivery_intelligence
