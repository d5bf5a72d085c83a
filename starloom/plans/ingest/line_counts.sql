SELECT count(*) FILTER (contains(line_text, 'a')) AS lines_with_a,
       count(*) FILTER (contains(line_text, 'b')) AS lines_with_b
FROM raw_lines
