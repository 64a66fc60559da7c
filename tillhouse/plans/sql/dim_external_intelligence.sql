-- The last version of each note.
-- uses: note_versions
SELECT * EXCLUDE (feed_id, received_at, item_no), (min(received_at) OVER note)::DATE AS intelligence_date
FROM note_versions
WINDOW note AS (PARTITION BY intelligence_track, entity_type, entity_value, search_query)
QUALIFY row_number() OVER (note ORDER BY received_at DESC, feed_id DESC, item_no DESC) = 1
