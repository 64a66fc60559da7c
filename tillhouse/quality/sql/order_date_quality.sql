-- Orders with timestamps out of order.
SELECT count(*) FILTER (order_approved_at < order_purchase_timestamp) AS approved_before_purchase,
       count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
       count(*) FILTER (order_estimated_delivery_date < order_purchase_timestamp) AS estimated_before_purchase,
       count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       if(delivered_orders = 0, 0, 100 * late_orders / delivered_orders) AS late_percent
FROM raw_orders
