-- The lines of review and metadata files. `field` maps an object's names to their last values.
-- DuckDB's parser also accepts trailing commas, NaN and Infinity, so those are ruled out here.
WITH judged AS (
    SELECT *,
           contains(file_name, 'review-') AS is_review,
           contains(file_name, 'meta-') AS is_meta,
           json_valid(line_text) AND NOT regexp_matches(
               regexp_replace(line_text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) AS is_json
    FROM raw_lines
    WHERE ends_with(file_name, '.json.gz') AND (is_review OR is_meta)
), objects AS (
    SELECT *,
           is_json AND regexp_matches(line_text, '^\s*\{') AS is_object,
           if(is_object, line_text, '{}') AS object
    FROM judged
), members AS (
    SELECT *,
           list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract(object, '$.*')) AS contents,
           list_sort(list_distinct(names)) AS unique_names
    FROM objects
)
SELECT file_name, line_no, landed_at, line_text, is_review, is_meta, is_json, is_object,
       string_split(string_split(file_name, '.')[1], '-')[-1] AS state,
       map(unique_names,
           [coalesce(contents[list_position(names, n)]::VARCHAR, 'null') FOR n IN unique_names]
       ) AS field,
       map(unique_names, [
           CASE WHEN v = 'true' THEN 1
                WHEN regexp_matches(v, '^-?\d') THEN nullif(try_cast(v AS DOUBLE), 0)
                WHEN regexp_full_match(v, '" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"')
                THEN try_cast(trim(v, '" ') AS DOUBLE) END
           FOR v IN map_values(field)]
       ) AS number
FROM members
