WITH flawed AS (
    SELECT *, CASE WHEN name IS NULL THEN 'null_name'
                   WHEN email IS NULL THEN 'null_email'
                   WHEN length(name) > 100 THEN 'name_too_long'
                   WHEN length(email) > 100 THEN 'email_too_long' END AS flaw
    FROM user_inserts
), judged AS (
    SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                   WHEN email IN (SELECT email FROM shop_users)
                     OR insert_no > min(insert_no) OVER (PARTITION BY email, flaw)
                   THEN 'duplicate_email'
                   ELSE 'accepted' END AS status
    FROM flawed
)
SELECT insert_no, status,
       CASE WHEN status = 'accepted' THEN (SELECT coalesce(max(id), 0) FROM shop_users)
            + row_number() OVER (PARTITION BY status ORDER BY insert_no) END AS id,
       name, email,
       CASE WHEN status = 'accepted' THEN coalesce(created_at, '2024-02-01') END AS created_at
FROM judged
