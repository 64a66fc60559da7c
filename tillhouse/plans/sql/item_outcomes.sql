-- Every raw order item beside its order, with the reason why it gives no line, or null.
WITH screened AS (
    SELECT i.*, o.* EXCLUDE (order_id),
           CASE WHEN order_item_id IS NULL THEN 'no_item_number'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
                WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product'
                WHEN (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE THEN 'unknown_seller'
                WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
                WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate' END AS flaw
    FROM raw_order_items i LEFT JOIN raw_orders o ON o.order_id = i.order_id
)
SELECT * EXCLUDE (flaw),
       coalesce(flaw, if(line_no > min(line_no) OVER (PARTITION BY order_id, order_item_id, flaw), 'duplicate', NULL))
           AS reason
FROM screened
