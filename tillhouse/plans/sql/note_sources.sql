-- The sources of each note, paired by position.
-- uses: dim_external_intelligence
WITH places AS (
    SELECT *, coalesce(greatest(json_array_length(source_titles), json_array_length(source_urls)), 0) AS longer,
           unnest(range(longer::INT)) AS place
    FROM dim_external_intelligence
), sources AS (
    SELECT *, source_titles -> ('$[' || place || ']') AS title, source_urls -> ('$[' || place || ']') AS url,
           internal_metric_context -> '$.total_revenue' AS revenue
    FROM places
)
SELECT intelligence_track, entity_type, entity_value, search_query, (place + 1)::INT AS source_no,
       if(json_type(title) = 'VARCHAR', title ->> '$', NULL) AS source_title,
       if(json_type(url) = 'VARCHAR', url ->> '$', NULL) AS source_url,
       if(json_type(revenue) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(revenue AS DOUBLE), NULL) AS noted_revenue
FROM sources
