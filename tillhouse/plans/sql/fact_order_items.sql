-- One line per order and item number.
-- uses: item_outcomes
SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       shipping_limit_date, price AS product_revenue, freight_value, price + freight_value AS total_item_value,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS estimated_delivery_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM item_outcomes
WHERE reason IS NULL
