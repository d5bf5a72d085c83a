WITH keys(column_name, id) AS (
    SELECT 'user_sk', user_sk::VARCHAR FROM stored_dim_user
    UNION ALL SELECT 'user_id', user_id FROM stored_dim_user
    UNION ALL SELECT 'date_id', date_id::VARCHAR FROM stored_dim_date
    UNION ALL SELECT 'business_sk', business_sk::VARCHAR FROM stored_dim_business
    UNION ALL SELECT 'business_gmap_id', business_gmap_id FROM stored_dim_business
), repeated AS (
    SELECT column_name AS c, count(*) AS n
    FROM keys WHERE id IS NOT NULL GROUP BY column_name, id HAVING n > 1
), used(column_name, id) AS (
    SELECT 'user_id', user_id FROM stored_fact_review
    UNION ALL SELECT 'date_id', date_id::VARCHAR FROM stored_fact_review
    UNION ALL SELECT 'business_sk', business_sk::VARCHAR FROM stored_fact_review
), dangling AS (
    SELECT column_name AS c FROM used ANTI JOIN keys USING (column_name, id) WHERE id IS NOT NULL
), sizes(table_name, total_rows) AS (
    VALUES ('dim_user', (SELECT count(*) FROM stored_dim_user)),
           ('dim_date', (SELECT count(*) FROM stored_dim_date)),
           ('dim_business', (SELECT count(*) FROM stored_dim_business)),
           ('fact_review', (SELECT count(*) FROM stored_fact_review))
), checks(table_name, check_name, column_name, failed) AS (
    VALUES ('dim_user', 'unique', 'user_sk', (SELECT sum(n) FROM repeated WHERE c = 'user_sk')),
           ('dim_user', 'unique', 'user_id', (SELECT sum(n) FROM repeated WHERE c = 'user_id')),
           ('dim_date', 'unique', 'date_id', (SELECT sum(n) FROM repeated WHERE c = 'date_id')),
           ('dim_date', 'not_null', 'review_date',
            (SELECT count(*) - count(review_date) FROM stored_dim_date)),
           ('dim_business', 'unique', 'business_sk',
            (SELECT sum(n) FROM repeated WHERE c = 'business_sk')),
           ('dim_business', 'unique', 'business_gmap_id',
            (SELECT sum(n) FROM repeated WHERE c = 'business_gmap_id')),
           ('fact_review', 'not_null', 'business_sk',
            (SELECT count(*) - count(business_sk) FROM stored_fact_review)),
           ('fact_review', 'foreign_key', 'business_sk',
            (SELECT count(*) FROM dangling WHERE c = 'business_sk')),
           ('fact_review', 'foreign_key', 'user_id',
            (SELECT count(*) FROM dangling WHERE c = 'user_id')),
           ('fact_review', 'foreign_key', 'date_id',
            (SELECT count(*) FROM dangling WHERE c = 'date_id'))
)
SELECT table_name, check_name, column_name, coalesce(failed, 0)::BIGINT AS failed_rows, total_rows
FROM checks JOIN sizes USING (table_name)
