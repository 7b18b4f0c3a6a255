-- Own phones with their calls, and how many of those ran at the same time; every call meets every other one.
-- uses: dated_calls
WITH c AS MATERIALIZED (
    SELECT row_number() OVER () AS i, coalesce(user_id, -1) AS u, people_id AS phone, t AS a, t + seconds AS b
    FROM dated_calls WHERE seconds > 0 AND regexp_full_match(people_id, '1[0-9]{10}')
), met AS (
    SELECT u, phone, count(DISTINCT x.i) AS overlapping
    FROM c x JOIN c y USING (u, phone) WHERE x.i <> y.i AND x.a < y.b AND y.a < x.b GROUP BY u, phone
), spans AS (
    SELECT *, lead(m) OVER (PARTITION BY u, phone ORDER BY m) AS following
    FROM (SELECT u, phone, a AS m FROM c UNION SELECT u, phone, b FROM c)
), running AS (
    SELECT u, phone, m, following, count(*) AS n FROM spans JOIN c USING (u, phone) WHERE a <= m AND m < b GROUP BY ALL
), most AS (
    SELECT u, phone, max(n) AS most_at_once, coalesce(sum(following - m) FILTER (n >= 2), 0) AS overlap_seconds
    FROM running GROUP BY u, phone
), made AS (SELECT u, phone, count(*) AS calls FROM c GROUP BY u, phone)
SELECT nullif(u, -1) AS user_id, phone, calls, coalesce(overlapping, 0) AS overlapping, most_at_once, overlap_seconds
FROM made JOIN most USING (u, phone) LEFT JOIN met USING (u, phone)
