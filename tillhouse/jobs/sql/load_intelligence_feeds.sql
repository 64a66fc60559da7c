-- What each feed does to an empty note table.
-- uses: judged_feed_items, note_versions
WITH versions AS (
    SELECT feed_id, [intelligence_track, entity_type, entity_value, search_query] AS note,
           rank() OVER (PARTITION BY note ORDER BY received_at, feed_id) = 1 AS is_new
    FROM note_versions
), applied AS (
    SELECT feed_id, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS replaced,
           count(DISTINCT note) FILTER (is_new) AS notes
    FROM versions GROUP BY 1
), judged AS (
    SELECT feed_id, count(*) AS items, count(*) FILTER (verdict != 'valid') AS invalid FROM judged_feed_items GROUP BY 1
)
SELECT feed_id,
       if(json_type(if(json_valid(payload), payload, '{}'), '$.items') = 'ARRAY', 'loaded', 'failed') AS status,
       coalesce(items, 0) AS items_read, coalesce(added, 0) AS inserted, coalesce(replaced, 0) AS updated,
       coalesce(invalid, 0) AS skipped, coalesce(notes, 0) AS new_notes
FROM intelligence_feeds LEFT JOIN judged USING (feed_id) LEFT JOIN applied USING (feed_id)
