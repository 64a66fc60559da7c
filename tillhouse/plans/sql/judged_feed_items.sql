-- Every element of every readable feed, with its stripped key and its verdict.
WITH documents AS (
    SELECT feed_id, received_at, json_extract(if(json_valid(payload), payload, '{}'), '$.items[*]') AS items
    FROM intelligence_feeds
), elements AS (
    SELECT feed_id, received_at, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item,
           ['intelligence_track', 'entity_type', 'entity_value', 'search_query'] AS key_names
    FROM documents
), keyed AS (
    SELECT *, [regexp_replace(json_extract_string(item, n), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               FOR n IN key_names] AS key
    FROM elements
), flaws AS (
    SELECT *, [key_names[n] FOR n IN [1, 2, 3, 4] IF coalesce(key[n], '') = ''] AS missing,
           [n FOR n IN ['internal_metric_context', 'source_titles', 'source_urls']
              IF json_type(item, n) NOT IN ('OBJECT', 'ARRAY', 'NULL')] AS scalars,
           [n FOR n IN key_names IF json_type(item, n) != 'VARCHAR'] AS not_text
    FROM keyed
)
SELECT feed_id, received_at, item_no, item, key,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN len(missing) > 0 THEN 'missing_fields'
            WHEN len(scalars) > 0 THEN 'not_container'
            WHEN len(not_text) > 0 THEN 'not_text'
            WHEN key[1] NOT IN ('product_category_market', 'geographic_logistics', 'delivery_customer_experience')
                THEN 'unknown_track'
            ELSE 'valid' END AS verdict,
       CASE verdict WHEN 'missing_fields' THEN array_to_string(missing, ', ')
                    WHEN 'not_container' THEN scalars[1] WHEN 'not_text' THEN not_text[1] END AS bad_fields
FROM flaws
