-- uses: parsed_lines
SELECT file_name, line_no, landed_at, state,
       field['user_id'] ->> '$' AS user_id,
       field['name'] ->> '$' AS name,
       field['gmap_id'] ->> '$' AS gmap_id,
       field['text'] ->> '$' AS text,
       number['rating'] AS rating,
       try_cast(regexp_extract(field['time'], '^-?\d+$') AS BIGINT) AS review_time,
       coalesce(json_extract(field['resp'], '$.text')::VARCHAR, 'null')
           NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS has_response,
       coalesce(field['pics'], 'null')
           NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS has_picture
FROM parsed_lines
WHERE is_review AND is_object
