-- Per column of the orders, what the latest updates do to the exported values.
-- uses: latest_updates
WITH pairs AS (
    SELECT to_json(o) AS before, to_json(u) AS after FROM raw_orders o JOIN latest_updates u ON u.order_id = o.order_id
), cells AS (
    SELECT column_name, before ->> column_name AS was, after ->> column_name AS becomes
    FROM (SELECT *, unnest(json_keys(before)) AS column_name FROM pairs)
)
SELECT column_name, count(*) FILTER (was IS NULL) AS filled, count(*) FILTER (becomes IS NULL) AS cleared,
       count(*) FILTER (was != becomes) AS corrected
FROM cells
WHERE was IS DISTINCT FROM becomes
GROUP BY 1
