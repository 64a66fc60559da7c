-- Each category beside each market note on it.
-- uses: vw_product_category_performance, dim_external_intelligence
SELECT *
FROM vw_product_category_performance JOIN dim_external_intelligence ON entity_value = product_category_name_english
WHERE intelligence_track = 'product_category_market' AND entity_type = 'product_category'
