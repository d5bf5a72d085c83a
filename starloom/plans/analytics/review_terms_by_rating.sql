WITH used AS (
    SELECT rating <= 2 AS is_low, list_distinct(regexp_extract_all(lower(text), '\p{L}+')) AS words
    FROM review_records
    WHERE text IS NOT NULL AND (rating BETWEEN 1 AND 2 OR rating BETWEEN 4 AND 5)
)
SELECT word, low_reviews, high_reviews,
       ((low_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE is_low))
       / ((high_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE NOT is_low)) AS complaint_ratio
FROM (
    SELECT word, count(*) FILTER (is_low) AS low_reviews,
           count(*) FILTER (NOT is_low) AS high_reviews
    FROM (SELECT is_low, unnest(words) AS word FROM used)
    GROUP BY word
    HAVING count(*) >= 20
)
