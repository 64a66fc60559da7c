-- Per purchase month, where the time goes and whom the late lines are down to.
-- uses: fact_order_items
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start_date,
       count(*) AS total_order_items,
       count(*) FILTER (is_late AND order_delivered_carrier_date > shipping_limit_date) AS late_from_seller,
       count(*) FILTER (is_late AND order_delivered_carrier_date <= shipping_limit_date) AS late_in_transit,
       count(*) FILTER (is_late AND (order_delivered_carrier_date > shipping_limit_date) IS NULL) AS late_unexplained,
       avg(epoch(order_approved_at - order_purchase_timestamp)) / 3600 AS approval_hours,
       avg(epoch(order_delivered_carrier_date - order_approved_at)) / 3600 AS handling_hours,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 3600 AS transit_hours
FROM fact_order_items
GROUP BY 1
