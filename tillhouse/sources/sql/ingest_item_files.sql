-- Typed order item records, with amounts rounded half to even.
-- uses: landed_records
WITH rounded AS (
    SELECT *, [try_cast(if(abs(v % 0.02) = 0.005, v - v % 0.01, round(v, 2)) AS DECIMAL(14,2))
               FOR v IN decimals] AS amounts
    FROM landed_records WHERE dataset = 'order_items'
)
SELECT file_id, record_no, texts[1] AS order_id, integers[2] AS order_item_id, texts[3] AS product_id,
       texts[4] AS seller_id, times[5] AS shipping_limit_date, amounts[6] AS price, amounts[7] AS freight_value,
       amounts[6] + amounts[7] AS total_item_value
FROM rounded
