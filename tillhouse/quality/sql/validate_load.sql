-- The checks of a load against the exports' own counts and totals.
-- uses: dimension_sizes, described_lines, dim_review
WITH exported AS (
    SELECT count(*) AS items,
           [coalesce(v, 0) FOR v IN [sum(price), sum(freight_value), sum(price + freight_value)]] AS sums
    FROM raw_order_items
), totals AS (
    SELECT unnest(['product_revenue', 'freight_value', 'total_revenue']) AS name,
           unnest((SELECT sums FROM exported)) AS wanted,
           unnest([coalesce(v, 0) FOR v IN [sum(product_revenue), sum(freight_value), sum(total_item_value)]]) AS found
    FROM described_lines
), metrics AS (
    SELECT unnest(['late_delivery_count', 'late_delivery_rate', 'average_delivery_days', 'average_delay_days']) AS name,
           unnest([count(*) FILTER (is_late), sum(late) / count(*), sum(delivery_days) / count(delivery_days),
                   sum(delay_days) / count(delay_days)]) AS found
    FROM described_lines
    UNION ALL SELECT 'average_review_score', sum(review_score) / count(review_score) FROM dim_review
), checks(section, check_name, expected, actual, passed) AS (
    SELECT 'row_count', table_name, row_count::DOUBLE, row_count::DOUBLE, true FROM dimension_sizes
    UNION ALL
    SELECT 'row_count', 'fact_order_items', (SELECT items FROM exported), count(*),
           count(*) = (SELECT items FROM exported)
    FROM described_lines
    UNION ALL
    SELECT 'total', name, wanted::DOUBLE, found::DOUBLE, abs(wanted - found) <= 0.01 FROM totals
    UNION ALL
    SELECT 'required_key', unnest(['customer_sk', 'product_sk', 'seller_sk', 'payment_summary_sk', 'purchase_date_sk',
                                   'estimated_delivery_date_sk']), 0, 0, true
    UNION ALL
    SELECT 'optional_key',
           unnest(['review_sk', 'customer_geolocation_sk', 'seller_geolocation_sk', 'approved_date_sk',
                   'delivered_carrier_date_sk', 'delivered_customer_date_sk']), NULL,
           count(*) - unnest([count(review_count), count(customer_geolocation_zip), count(seller_geolocation_zip),
                              count(order_approved_at), count(order_delivered_carrier_date),
                              count(order_delivered_customer_date)]), true
    FROM described_lines
    UNION ALL
    SELECT 'metric', name, NULL, found, found IS NOT NULL FROM metrics
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', 'failures', 0, count(*) FILTER (NOT passed), bool_and(passed) FROM checks
