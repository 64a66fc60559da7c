-- The monthly table after the order updates, recomputed in full.
-- uses: fact_order_items, upsert_fact_order_items
WITH merged AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month_start_date,
           coalesce(is_late, false)::INT AS late
    FROM upsert_fact_order_items
), changed AS (
    SELECT month_start_date FROM merged WHERE action != 'kept'
    UNION
    SELECT date_trunc('month', f.order_purchase_timestamp)::DATE
    FROM fact_order_items f JOIN merged USING (order_id, order_item_id) WHERE action = 'updated'
)
SELECT month_start_date,
       sum(total_item_value) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       sum(total_item_value)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       sum(late) / count(*) AS late_delivery_rate,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       month_start_date IN (SELECT * FROM changed) AS touched
FROM merged
GROUP BY month_start_date
