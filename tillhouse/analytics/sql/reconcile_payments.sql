-- Billed against paid, per order.
-- uses: fact_order_items
WITH sold AS (SELECT order_id, count(*) AS lines, sum(total_item_value) AS worth FROM fact_order_items GROUP BY 1),
     settled AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS amount FROM raw_order_payments GROUP BY 1)
SELECT order_id, coalesce(lines, 0) AS line_count, coalesce(worth, 0) AS billed, coalesce(amount, 0) AS paid,
       paid - billed AS difference,
       CASE WHEN lines IS NULL THEN 'no_lines' WHEN payments IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid'
            ELSE 'balanced' END AS status
FROM raw_orders LEFT JOIN sold USING (order_id) LEFT JOIN settled USING (order_id)
