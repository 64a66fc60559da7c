-- Figures between seller and customer states.
-- uses: described_lines, dim_geolocation
WITH routes AS (
    SELECT l.*, 2 * 6371 * asin(sqrt(
               sin(radians(c.latitude - s.latitude) / 2) ^ 2
               + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ^ 2
           )) AS km
    FROM described_lines l
    LEFT JOIN dim_geolocation c ON c.zip_code_prefix = customer_geolocation_zip
    LEFT JOIN dim_geolocation s ON s.zip_code_prefix = seller_geolocation_zip
)
SELECT seller_state, customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items,
       count(km) AS located_items,
       avg(km) AS average_distance_km,
       sum(total_item_value) AS total_revenue,
       sum(delivery_days) / count(delivery_days) AS average_delivery_days,
       sum(late) / count(*) AS late_delivery_rate,
       sum(freight_value)::DOUBLE / nullif(sum(total_item_value), 0)::DOUBLE AS freight_ratio
FROM routes
GROUP BY ALL
