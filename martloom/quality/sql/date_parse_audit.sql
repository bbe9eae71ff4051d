SELECT source, raw_text, count(*) AS row_count,
       CASE WHEN regexp_full_match(raw_text, '\d\d/\d\d/\d\d\d\d') AND raw_text NOT LIKE '%0000'
            THEN try_strptime(raw_text, '%d/%m/%Y')::DATE END AS recovered_date
FROM raw_cells
WHERE column_name IN ('launch_date', 'sale_date', 'last_counted_date')
  AND raw_text IS NOT NULL AND @timestamp{raw_text} IS NULL
GROUP BY source, raw_text
