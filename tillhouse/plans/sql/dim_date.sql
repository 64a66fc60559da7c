-- The calendar of observed dates.
WITH seen AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date])::DATE AS d FROM raw_orders
    UNION SELECT shipping_limit_date::DATE FROM raw_order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp])::DATE FROM raw_order_reviews
)
SELECT d AS full_date, year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month,
       monthname(d) AS month_name, day(d)::SMALLINT AS day, isodow(d)::SMALLINT AS day_of_week,
       dayname(d) AS day_name, weekofyear(d)::SMALLINT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM seen
WHERE d IS NOT NULL
