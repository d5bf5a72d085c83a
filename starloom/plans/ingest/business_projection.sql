-- uses: delivered_businesses
SELECT * EXCLUDE (landed_at) FROM delivered_businesses
