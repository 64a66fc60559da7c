-- What the nine stored tables hold.
-- uses: dimension_sizes, fact_order_items, dim_external_intelligence
SELECT table_name, row_count, row_count AS key_count, NULL::DECIMAL(38,2) AS total_revenue FROM dimension_sizes
UNION ALL SELECT 'fact_order_items', count(*), count(*), coalesce(sum(total_item_value), 0) FROM fact_order_items
UNION ALL SELECT 'dim_external_intelligence', count(*), count(*), NULL FROM dim_external_intelligence
