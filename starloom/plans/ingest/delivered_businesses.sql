-- uses: parsed_lines
SELECT file_name, line_no, landed_at,
       field['name'] ->> '$' AS business_name,
       field['address'] ->> '$' AS address,
       field['url'] ->> '$' AS url,
       field['gmap_id'] ->> '$' AS gmap_id,
       state,
       field['description'] ->> '$' AS description,
       number['longitude'] AS longitude,
       number['latitude'] AS latitude,
       nullif(CASE field['category'][1]
                  WHEN '"' THEN json_extract_string(field['category'], '$')
                  WHEN '['
                  THEN array_to_string(json_extract_string(field['category'], '$[*]'), ', ')
              END, '') AS category,
       number['avg_rating'] AS avg_rating,
       try_cast(regexp_extract(field['num_of_reviews'], '^-?\d+$') AS BIGINT) AS num_of_reviews,
       field['price'] ->> '$' AS price,
       CASE WHEN regexp_full_match(field['hours'],
                                   '\[((null|\[((null|"(\\.|[^"\\])*"),?)*\]),?)*\]')
            THEN field['hours'] END AS hours
FROM parsed_lines
WHERE is_meta AND is_object
