-- Locations rolled up to states, with unweighted means.
-- uses: vw_geographic_revenue
SELECT customer_state, sum(g.total_orders)::BIGINT AS total_orders, sum(total_order_items)::BIGINT AS total_order_items,
       sum(g.total_revenue) AS total_revenue, sum(product_revenue) AS product_revenue,
       sum(g.freight_revenue) AS freight_revenue,
       sum(g.total_revenue)::DOUBLE / sum(g.total_orders) AS average_order_value,
       avg(average_review_score) AS average_review_score, avg(average_delivery_days) AS average_delivery_days,
       avg(late_delivery_rate) AS late_delivery_rate,
       sum(g.freight_revenue)::DOUBLE / nullif(sum(g.total_revenue), 0)::DOUBLE AS freight_ratio
FROM vw_geographic_revenue g
GROUP BY customer_state
