-- Delivery performance with every subtotal.
-- uses: described_lines
SELECT grouping(order_status) = 0 AS by_status, grouping(product_category_name_english) = 0 AS by_category,
       grouping(customer_state) = 0 AS by_state, order_status, product_category_name_english, customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(late)::BIGINT AS late_delivery_count,
       sum(late) / count(*) AS late_delivery_rate,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(delay_days) / count(delay_days) AS average_delay_days
FROM described_lines
GROUP BY CUBE (order_status, product_category_name_english, customer_state)
HAVING count(*) > 0
