-- The five latest-delivering categories of at least average revenue.
-- uses: vw_product_category_performance
SELECT * EXCLUDE (total_order_items, product_revenue, freight_revenue)
FROM vw_product_category_performance
QUALIFY total_revenue * count(total_revenue) OVER () >= sum(total_revenue) OVER ()
ORDER BY late_delivery_rate DESC, total_revenue DESC, product_category_name_english, product_category_name
LIMIT 5
