-- uses: raw_file_routing, delivered_reviews, delivered_businesses
WITH files AS (
    SELECT file_name, landed_at::DATE AS day FROM raw_file_routing WHERE is_meta OR is_review
), reviews AS (
    SELECT * FROM delivered_reviews JOIN files USING (file_name)
), businesses AS (
    SELECT gmap_id, min(day) AS day
    FROM delivered_businesses JOIN files USING (file_name)
    GROUP BY gmap_id, business_name, description, address, url, longitude, latitude, category,
             price, hours, state
), facts AS (
    SELECT r.day, b.gmap_id IS NULL AS is_orphan
    FROM reviews r LEFT JOIN businesses b ON r.gmap_id = b.gmap_id AND b.day <= r.day
), users AS (
    SELECT min(day) AS day FROM reviews GROUP BY user_id, name
), dates AS (
    SELECT min(day) AS day FROM reviews GROUP BY review_time
)
SELECT load_date, file_count,
       (SELECT count(*) FROM users WHERE day = load_date) AS new_users,
       (SELECT count(*) FROM dates WHERE day = load_date) AS new_dates,
       (SELECT count(*) FROM businesses WHERE day = load_date) AS new_businesses,
       (SELECT count(*) FROM facts WHERE day = load_date) AS new_facts,
       (SELECT count(*) FROM facts WHERE day = load_date AND is_orphan) AS orphan_facts
FROM (SELECT day AS load_date, count(*) AS file_count FROM files GROUP BY day)
