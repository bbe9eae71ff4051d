SELECT * RENAME (cleaned AS parsed_value),
       CASE WHEN cleaned IS NULL THEN 'unparsed'
            WHEN regexp_matches(raw_text, '[(%]|\d[eE]\d|,\d?\d?(\D|$)|,\d\d\d\d') THEN 'suspect'
            ELSE 'stripped' END AS verdict
FROM lenient_number
WHERE NOT regexp_full_match(raw_text, '-?\d+(\.\d+)?')
