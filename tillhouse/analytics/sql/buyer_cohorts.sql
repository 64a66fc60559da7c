-- Repeat purchases by the month of the first order.
-- uses: described_lines
WITH bought AS (
    SELECT *, min(month_start_date) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM described_lines WHERE customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_buyers FROM bought GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month_start_date)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers, count(DISTINCT order_id) AS total_orders,
       sum(total_item_value) AS total_revenue
FROM bought JOIN sizes USING (cohort_month)
GROUP BY ALL
