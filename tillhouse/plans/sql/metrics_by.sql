-- The approved metrics of delivered orders by state and payment type.
-- uses: described_lines
SELECT customer_state, primary_payment_type,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       count(DISTINCT order_id) AS total_orders,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(late) / count(*) AS late_delivery_rate,
       sum(review_score) / count(review_score) AS average_review_score,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(freight_value)::DOUBLE / nullif(sum(total_item_value), 0)::DOUBLE AS freight_ratio
FROM described_lines
WHERE order_status = 'delivered'
GROUP BY ALL
