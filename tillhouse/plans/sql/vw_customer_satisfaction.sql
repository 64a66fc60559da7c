-- Figures per review score.
-- uses: described_lines
SELECT review_score,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(delay_days) / count(delay_days) AS average_delay_days,
       sum(late) / count(*) AS late_delivery_rate,
       sum(review_response_days) / count(review_response_days) AS average_review_response_days
FROM described_lines
GROUP BY ALL
