-- Categories and states with sales or notes.
-- uses: described_lines, dim_external_intelligence
WITH sold AS (
    SELECT 'product_category' AS entity_type, product_category_name_english AS entity_value, count(*) AS lines,
           sum(total_item_value) AS revenue
    FROM described_lines GROUP BY 2
    UNION ALL
    SELECT 'customer_state', customer_state, count(*), sum(total_item_value)
    FROM described_lines WHERE customer_state IS NOT NULL GROUP BY 2
), noted AS (
    SELECT entity_type, entity_value, count(*) AS notes
    FROM dim_external_intelligence
    WHERE (intelligence_track = 'product_category_market' AND entity_type = 'product_category')
       OR (intelligence_track = 'geographic_logistics' AND entity_type = 'customer_state')
    GROUP BY 1, 2
)
SELECT entity_type, entity_value, coalesce(notes, 0) AS note_count, coalesce(lines, 0) AS total_order_items,
       coalesce(revenue, 0) AS total_revenue,
       CASE WHEN notes IS NULL THEN 'no_note' WHEN lines IS NULL THEN 'no_sales' ELSE 'covered' END AS status
FROM sold FULL JOIN noted USING (entity_type, entity_value)
