-- The broken rules, with the number of rows that break each.
-- uses: broken_rule_rows
SELECT table_name, column_name, rule_name, count(*) AS violations FROM broken_rule_rows GROUP BY ALL
