-- One place per zip prefix.
-- uses: cleaned_spellings
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, c.name AS city, s.code AS state,
           if(isnan(geolocation_lat), NULL, geolocation_lat) AS lat,
           if(isnan(geolocation_lng), NULL, geolocation_lng) AS lng
    FROM raw_geolocation
    LEFT JOIN cleaned_spellings c ON c.raw = geolocation_city
    LEFT JOIN cleaned_spellings s ON s.raw = geolocation_state
), usual AS (
    SELECT zip_code_prefix, city, state FROM points GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, city, state) = 1
), centres AS (
    SELECT zip_code_prefix, round(avg(lat), 6) AS latitude, round(avg(lng), 6) AS longitude,
           count(*) AS source_row_count
    FROM points GROUP BY 1
)
SELECT * FROM usual JOIN centres USING (zip_code_prefix)
