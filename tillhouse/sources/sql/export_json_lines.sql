-- The lines with numbers as floats and times as ISO text.
-- uses: fact_order_items
SELECT order_id, order_item_id, order_status, strftime(f.order_purchase_timestamp, '%Y-%m-%d') AS purchase_date,
       replace(strftime(f.order_purchase_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS order_purchase_timestamp,
       replace(strftime(order_delivered_customer_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS order_delivered_customer_date,
       product_revenue::DOUBLE AS product_revenue, freight_value::DOUBLE AS freight_value,
       total_item_value::DOUBLE AS total_item_value, delay_days, is_late
FROM fact_order_items f
