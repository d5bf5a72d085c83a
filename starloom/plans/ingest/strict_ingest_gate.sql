-- uses: parsed_lines, raw_line_quarantine
SELECT file_name,
       if(count(reason) > 0, 'refused', 'accepted') AS status,
       count(*) FILTER (NOT is_json) AS skipped_lines,
       count(reason) AS fatal_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_fatal_line,
       first(reason ORDER BY line_no) FILTER (reason IS NOT NULL) AS first_reason,
       if(count(reason) > 0, 0, count(*) FILTER (is_object)) AS loaded_lines
FROM parsed_lines
LEFT JOIN (
    SELECT file_name, line_no, min(reason) AS reason
    FROM raw_line_quarantine
    WHERE reason <> 'malformed'
    GROUP BY ALL
) USING (file_name, line_no)
GROUP BY file_name
