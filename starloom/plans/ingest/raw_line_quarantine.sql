-- uses: parsed_lines
SELECT file_name, line_no, if(is_json, 'not_object', 'malformed') AS reason, line_text
FROM parsed_lines
WHERE NOT is_object
UNION ALL
SELECT file_name, line_no, 'bad_type:' || name, line_text
FROM (SELECT *, unnest(map_keys(field)) AS name, unnest(map_values(field)) AS v FROM parsed_lines)
WHERE v <> 'null' AND CASE
    WHEN is_review AND name = 'time' OR is_meta AND name = 'num_of_reviews'
    THEN try_cast(regexp_extract(v, '^-?\d+$') AS BIGINT) IS NULL
    WHEN is_review AND name = 'rating'
         OR is_meta AND name IN ('longitude', 'latitude', 'avg_rating')
    THEN number[name] IS NULL AND NOT regexp_full_match(v, '-?\d.*|false|""|\[\]|\{\}')
    WHEN is_meta AND name = 'category'
    THEN NOT regexp_full_match(v, '".*|\[("(\\.|[^"\\])*",?)*\]')
    WHEN is_meta AND name = 'hours'
    THEN NOT regexp_full_match(v, '\[((null|\[((null|"(\\.|[^"\\])*"),?)*\]),?)*\]')
END
