-- Every line with the attributes of all its dimensions.
-- uses: fact_order_items, dim_customer, dim_seller, dim_product, dim_payment_summary, dim_review
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month_start_date,
       coalesce(is_late, false)::INT AS late
FROM fact_order_items
JOIN (SELECT * RENAME (geolocation_zip AS customer_geolocation_zip) FROM dim_customer) USING (customer_id)
JOIN (SELECT * RENAME (geolocation_zip AS seller_geolocation_zip) FROM dim_seller) USING (seller_id)
JOIN dim_product USING (product_id)
JOIN dim_payment_summary USING (order_id)
LEFT JOIN dim_review USING (order_id)
