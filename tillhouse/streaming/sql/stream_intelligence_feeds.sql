-- The streamed notes equal the batch ones, and count their versions.
-- uses: dim_external_intelligence, note_versions
SELECT intelligence_track, entity_type, entity_value, search_query, n.market_summary, n.business_recommendation,
       intelligence_date, count(*) AS version_count
FROM dim_external_intelligence n JOIN note_versions USING (intelligence_track, entity_type, entity_value, search_query)
GROUP BY ALL
