-- The ten categories to research.
-- uses: vw_product_category_performance
SELECT * EXCLUDE (total_order_items, average_delivery_days)
FROM vw_product_category_performance
ORDER BY total_revenue DESC, product_category_name_english, product_category_name
LIMIT 10
