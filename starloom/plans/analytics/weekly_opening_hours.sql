-- uses: current_businesses
WITH entries AS (
    SELECT gmap_id, entry_no, entry[1] AS day_name, entry[2] AS span
    FROM (
        SELECT gmap_id, unnest(hours) AS entry, generate_subscripts(hours, 1)::INT AS entry_no
        FROM current_businesses
    )
), ranges AS (
    SELECT *, regexp_extract(
        unnest(string_split(coalesce(span, ''), ', ')),
        '^([1-9]|1[0-2])(?::([0-5]\d))?([AP]M)?[-–]([1-9]|1[0-2])(?::([0-5]\d))?([AP]M)$',
        ['h1', 'm1', 'half1', 'h2', 'm2', 'half2']) AS r
    FROM entries
), minutes AS (
    SELECT *,
           try_cast(r.h1 AS INT) % 12 * 60 + ('0' || r.m1)::INT
               + if((r.half1 || r.half2)[1] = 'P', 720, 0) AS opens,
           try_cast(r.h2 AS INT) % 12 * 60 + ('0' || r.m2)::INT
               + if(r.half2 = 'PM', 720, 0) AS closes
    FROM ranges
)
SELECT gmap_id, entry_no, day_name, span,
       CASE WHEN span = 'Closed' THEN 0
            WHEN span = 'Open 24 hours' THEN 1440
            WHEN count(opens) = count(*) THEN sum(closes - opens + if(closes > opens, 0, 1440))
       END::INT AS open_minutes
FROM minutes
GROUP BY gmap_id, entry_no, day_name, span
