-- uses: dated_reviews
SELECT sha256(concat_ws(':', length(gmap_id), gmap_id, user_id, review_time)) AS review_id,
       gmap_id AS product_id, user_id AS reviewer_id, review_time, rating, text AS review_text,
       written_at::DATE AS review_date,
       count(*) OVER (PARTITION BY gmap_id, user_id, review_time) AS version_count
FROM dated_reviews
WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND written_at IS NOT NULL AND stars IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gmap_id, user_id, review_time
    ORDER BY loaded_at DESC, rating DESC, text DESC NULLS LAST
) = 1
