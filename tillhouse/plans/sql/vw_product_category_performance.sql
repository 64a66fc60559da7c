-- Figures per category.
-- uses: described_lines
SELECT product_category_name_english, product_category_name,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(review_score) / count(review_score) AS average_review_score,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(late) / count(*) AS late_delivery_rate,
       sum(freight_value)::DOUBLE / nullif(sum(total_item_value), 0)::DOUBLE AS freight_ratio
FROM described_lines
GROUP BY ALL
