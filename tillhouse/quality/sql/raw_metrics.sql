-- Control figures of the raw exports.
SELECT (SELECT count(DISTINCT order_id) FROM raw_orders) AS total_orders, count(*) AS total_order_items,
       count(DISTINCT product_id) AS products_sold, count(DISTINCT seller_id) AS sellers_active,
       coalesce(sum(price), 0) AS product_revenue, coalesce(sum(freight_value), 0) AS freight_revenue,
       coalesce(sum(price + freight_value), 0) AS total_revenue,
       coalesce(product_revenue::DOUBLE / nullif((SELECT count(*) FROM raw_orders), 0), 0) AS average_order_value,
       coalesce(100 * freight_revenue::DOUBLE / nullif(total_revenue, 0)::DOUBLE, 0) AS freight_percent,
       (SELECT sum(review_score) / count(review_score) FROM raw_order_reviews) AS average_review_score
FROM raw_order_items
