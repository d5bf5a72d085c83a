-- uses: parsed_lines
SELECT file_name,
       count(*) FILTER (is_object AND is_review) AS review_rows,
       count(*) FILTER (is_object AND is_meta) AS business_rows,
       count(number['rating']) FILTER (is_review) AS rated_rows,
       count(*) FILTER (NOT is_object) AS quarantined_lines
FROM parsed_lines
GROUP BY file_name
