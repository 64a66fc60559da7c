-- Typed order records.
-- uses: landed_records
SELECT file_id, record_no, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_status,
       times[4] AS order_purchase_timestamp, times[5] AS order_approved_at, times[6] AS order_delivered_carrier_date,
       times[7] AS order_delivered_customer_date, times[8] AS order_estimated_delivery_date,
       (list_count(texts[4:8]) - list_count(times[4:8]))::INT AS bad_timestamps
FROM landed_records
WHERE dataset = 'orders'
