-- All columns but the surrogate key.
SELECT DISTINCT user_id, name AS reviewer_name FROM review_records
