-- uses: delivered_reviews
SELECT * EXCLUDE (landed_at, state) FROM delivered_reviews
