-- The streamed fact equals the batch one.
-- uses: fact_order_items
SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_purchase_timestamp, product_revenue,
       freight_value, total_item_value, delivery_days, is_late
FROM fact_order_items
