-- The fields of the valid feed items, with the entity type as it was sent.
-- uses: judged_feed_items
SELECT feed_id, received_at, item_no,
       key[1] AS intelligence_track, key[2] AS entity_type, key[3] AS entity_value, key[4] AS search_query,
       if(json_type(item, 'market_summary') = 'VARCHAR', item ->> 'market_summary', NULL)
           AS market_summary,
       if(json_type(item, 'target_customer_segment') = 'VARCHAR', item ->> 'target_customer_segment', NULL)
           AS target_customer_segment,
       if(json_type(item, 'business_recommendation') = 'VARCHAR', item ->> 'business_recommendation', NULL)
           AS business_recommendation,
       if(json_type(item, 'risk_or_challenge') = 'VARCHAR', item ->> 'risk_or_challenge', NULL)
           AS risk_or_challenge,
       nullif((item -> 'internal_metric_context')::VARCHAR, 'null') AS internal_metric_context,
       nullif((item -> 'source_titles')::VARCHAR, 'null') AS source_titles,
       nullif((item -> 'source_urls')::VARCHAR, 'null') AS source_urls
FROM judged_feed_items
WHERE verdict = 'valid'
