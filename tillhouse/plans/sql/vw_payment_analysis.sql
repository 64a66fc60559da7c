-- Figures per way of paying.
-- uses: described_lines
SELECT primary_payment_type, payment_type_count, max_payment_installments,
       has_credit_card, has_boleto, has_voucher, has_debit_card,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value) AS total_revenue,
       sum(product_revenue) AS product_revenue,
       sum(freight_value) AS freight_revenue,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(review_score) / count(review_score) AS average_review_score,
       sum(late) / count(*) AS late_delivery_rate
FROM described_lines
GROUP BY ALL
