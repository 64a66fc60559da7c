-- The twenty categories with the most uncleaned revenue.
SELECT coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
       coalesce(sum(price + freight_value), 0) AS total_revenue
FROM raw_order_items
LEFT JOIN raw_products USING (product_id)
LEFT JOIN raw_category_translation t USING (product_category_name)
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 20
