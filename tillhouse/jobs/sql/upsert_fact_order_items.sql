-- The lines after the order updates.
-- uses: fact_order_items, latest_updates
WITH batch AS (
    SELECT order_id, order_item_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date, price + freight_value AS total_item_value,
           (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
           (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days, is_late
    FROM raw_order_items JOIN latest_updates USING (order_id)
    SEMI JOIN raw_customers USING (customer_id)
    SEMI JOIN raw_products USING (product_id)
    SEMI JOIN raw_sellers USING (seller_id)
    WHERE order_item_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1
)
SELECT batch.*, if(f.seller_id IS NULL, 'inserted', 'updated') AS action
FROM batch LEFT JOIN fact_order_items f USING (order_id, order_item_id)
UNION ALL
SELECT order_id, order_item_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, total_item_value, delivery_days, delay_days, is_late, 'kept'
FROM fact_order_items ANTI JOIN batch USING (order_id, order_item_id)
