SELECT file_name,
       ends_with(file_name, '.json.gz') AND contains(file_name, 'meta-') AS is_meta,
       ends_with(file_name, '.json.gz') AND contains(file_name, 'review-') AS is_review,
       CASE WHEN is_meta OR is_review
            THEN string_split(string_split(file_name, '.')[1], '-')[-1] END AS state,
       count(*) AS line_count,
       max(landed_at) AS landed_at
FROM raw_lines
GROUP BY file_name
