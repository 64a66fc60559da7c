-- Size, repeated rows and missing values per raw table and column.
-- Each table gets one extra row that isn't counted, so that the columns of an empty table show too.
WITH all_rows(table_name, is_row, members) AS (
    SELECT 'raw_orders', is_row, to_json(r)
    FROM (SELECT *, true AS is_row FROM raw_orders UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_order_items', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_order_items UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_order_payments', is_row, to_json(r)
    FROM (SELECT *, true AS is_row FROM raw_order_payments UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_order_reviews', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_order_reviews UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_customers', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_customers UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_sellers', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_sellers UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_products', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_products UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_geolocation', is_row, to_json(r)
    FROM (SELECT *, true AS is_row FROM raw_geolocation UNION ALL BY NAME SELECT NULL AS is_row) r
    UNION ALL
    SELECT 'raw_category_translation', is_row, to_json(r)
    FROM (SELECT * EXCLUDE (line_no), true AS is_row FROM raw_category_translation
          UNION ALL BY NAME SELECT NULL AS is_row) r
), sizes AS (
    SELECT table_name, count(is_row) AS row_count, count(*) - count(DISTINCT members::VARCHAR) AS duplicate_rows
    FROM all_rows GROUP BY 1
), gaps AS (
    SELECT table_name, column_name,
           count(is_row) FILTER (json_extract(members, column_name)::VARCHAR IN ('null', 'NaN')) AS null_count
    FROM (SELECT *, unnest(json_keys(members)) AS column_name FROM all_rows)
    WHERE column_name != 'is_row' GROUP BY 1, 2
), shares AS (
    SELECT *, 10000 * null_count // nullif(row_count, 0) AS whole,
           2 * (10000 * null_count % nullif(row_count, 0)) AS twice_rest
    FROM sizes JOIN gaps USING (table_name)
)
SELECT table_name, column_name, row_count, count(*) OVER (PARTITION BY table_name)::INT AS column_count,
       duplicate_rows, null_count,
       ((whole + (twice_rest + whole % 2 > row_count)::INT) * 0.01)::DECIMAL(5,2) AS null_percent
FROM shares
