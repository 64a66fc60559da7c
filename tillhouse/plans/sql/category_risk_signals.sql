-- The signals of the five largest categories.
-- uses: vw_product_category_performance
SELECT product_category_name_english, total_revenue, total_orders, late_delivery_rate, average_review_score,
       freight_ratio
FROM vw_product_category_performance
ORDER BY total_revenue DESC, product_category_name_english, product_category_name
LIMIT 5
