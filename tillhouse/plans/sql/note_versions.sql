-- The valid feed items under the current name of their entity type.
-- uses: valid_feed_items
SELECT * REPLACE (if(intelligence_track = 'product_category_market' AND entity_type = 'product_category_name_english',
                     'product_category', entity_type) AS entity_type)
FROM valid_feed_items
