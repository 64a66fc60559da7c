-- Bundles by brute force, for small tables only.
-- uses: fact_order_items
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM fact_order_items
), links AS (
    SELECT a.product_id, b.product_id AS partner
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY 1, 2 HAVING count(*) > 1
), reached AS (
    SELECT product_id, product_id AS origin FROM links GROUP BY 1 HAVING product_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_id) WHERE origin < partner
), bundles AS (
    SELECT product_id, min(origin) AS bundle_id FROM reached GROUP BY 1
)
SELECT product_id, bundle_id, count(*) OVER (PARTITION BY bundle_id) AS bundle_size, link_count
FROM bundles JOIN (SELECT product_id, count(*) AS link_count FROM links GROUP BY 1) USING (product_id)
