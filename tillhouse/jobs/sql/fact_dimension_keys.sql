-- Where each line's twelve keys lead.
-- uses: described_lines
SELECT order_id, order_item_id, customer_id, product_id, seller_id, primary_payment_type, review_count,
       customer_geolocation_zip, seller_geolocation_zip, order_purchase_timestamp::DATE AS purchase_date,
       order_approved_at::DATE AS approved_date, order_delivered_carrier_date::DATE AS delivered_carrier_date,
       order_delivered_customer_date::DATE AS delivered_customer_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date
FROM described_lines
