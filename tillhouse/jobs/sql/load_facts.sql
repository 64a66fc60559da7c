-- Where the exported items go in a first and a second load.
-- uses: item_outcomes
WITH counted AS (
    SELECT unnest([1, 2]) AS run_no, count(*) AS raw_rows, count(*) FILTER (reason != 'duplicate') AS skipped_rows,
           count(*) FILTER (reason = 'duplicate') AS duplicate_rows, count(*) FILTER (reason IS NULL) AS stored_rows,
           coalesce(sum(price + freight_value) FILTER (reason IS NULL), 0) AS total_revenue
    FROM item_outcomes
)
SELECT run_no, raw_rows, skipped_rows, duplicate_rows, if(run_no = 1, stored_rows, 0) AS inserted,
       if(run_no = 2, stored_rows, 0) AS updated, stored_rows, total_revenue
FROM counted
