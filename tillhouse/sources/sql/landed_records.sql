-- The records of acceptable files. Their required fields are listed as texts, and as read by each type.
-- uses: split_files
WITH numbered AS (
    SELECT file_id, dataset, received_at, required, records[1] AS header,
           generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS fields
    FROM split_files WHERE len(absent) = 0
), picked AS (
    SELECT *, [if(list_contains(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'], v), NULL, v)
               FOR v IN [fields[list_position(header, name)] FOR name IN required]] AS texts
    FROM numbered WHERE record_no > 0
)
SELECT file_id, dataset, received_at, record_no, texts,
       [try_cast(regexp_extract(v, '^ *([+-]?\d+) *$', 1) AS BIGINT) FOR v IN texts] AS integers,
       [try_cast(regexp_extract(v, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(35,18)) FOR v IN texts] AS decimals,
       [try_cast(regexp_extract(v, '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?) *$', 1)
                 AS TIMESTAMP) FOR v IN texts] AS times
FROM picked
