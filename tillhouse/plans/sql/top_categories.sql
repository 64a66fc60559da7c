-- The ten largest categories.
-- uses: vw_product_category_performance
SELECT product_category_name_english, COLUMNS('_revenue$'), total_orders, average_order_value, average_review_score
FROM vw_product_category_performance
ORDER BY total_revenue DESC, product_category_name_english, product_category_name
LIMIT 10
