-- Quarterly figures under each date role.
-- uses: described_lines
WITH roles AS (
    SELECT *, unnest(['purchase', 'approval', 'carrier', 'delivery', 'estimate']) AS date_role,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS moment
    FROM described_lines
)
SELECT date_role, year(moment)::SMALLINT AS year, quarter(moment)::SMALLINT AS quarter,
       sum(total_item_value) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(late) / count(*) AS late_delivery_rate,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days
FROM roles
GROUP BY ALL
