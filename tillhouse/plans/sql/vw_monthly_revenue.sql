-- Figures per purchase month.
-- uses: described_lines
SELECT year(month_start_date)::SMALLINT AS year, month(month_start_date)::SMALLINT AS month,
       monthname(month_start_date) AS month_name, month_start_date,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(late) / count(*) AS late_delivery_rate,
       sum(review_score) / count(review_score) AS average_review_score,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(freight_value)::DOUBLE / nullif(sum(total_item_value), 0)::DOUBLE AS freight_ratio
FROM described_lines
GROUP BY ALL
