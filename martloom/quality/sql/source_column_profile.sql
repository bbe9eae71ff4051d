WITH counted AS (
    SELECT *, count(raw_text) OVER (PARTITION BY source, column_name, raw_text) AS copies
    FROM raw_cells
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(raw_text) AS null_count,
       count(*) FILTER (@strip{raw_text} = '') AS blank_count,
       count(DISTINCT raw_text) AS distinct_count, max(length(raw_text)) AS max_length,
       first(raw_text ORDER BY copies DESC, raw_text) AS top_value, max(copies) AS top_count
FROM counted
GROUP BY source, column_name
