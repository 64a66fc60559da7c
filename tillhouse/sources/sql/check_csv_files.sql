-- The verdict on each landed file.
-- uses: split_files
SELECT file_id, dataset,
       CASE WHEN required IS NULL THEN 'unknown_dataset' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END
           AS status,
       if(status = 'missing_columns', array_to_string(absent, ', '), NULL) AS missing_columns,
       if(status = 'ok', len(records) - 1, NULL) AS record_count
FROM split_files
