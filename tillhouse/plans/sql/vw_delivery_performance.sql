-- Delivery per purchase month and order status.
-- uses: described_lines
SELECT year(month_start_date)::SMALLINT AS year, month(month_start_date)::SMALLINT AS month,
       monthname(month_start_date) AS month_name, month_start_date, order_status,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(late)::BIGINT AS late_delivery_count,
       sum(late) / count(*) AS late_delivery_rate,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(estimated_delivery_days) / count(estimated_delivery_days) AS average_estimated_delivery_days,
       sum(delay_days) / count(delay_days) AS average_delay_days,
       sum(total_item_value) AS total_revenue
FROM described_lines
GROUP BY ALL
