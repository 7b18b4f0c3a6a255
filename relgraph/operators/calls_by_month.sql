-- Deduplicated valid calls per caller pair and month, with their total seconds.
-- uses: call_yearmonth
WITH valid AS (
    SELECT * FROM call_yearmonth
    WHERE regexp_full_match(other_mobile, '1[0-9]{10}') AND NOT starts_with(other_mobile, '10')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, people_id, other_mobile, call_start, call_seconds
        ORDER BY call_type NULLS FIRST) AS rn
    FROM valid
)
SELECT user_id, people_id, other_mobile, yearmonth, count(*) AS cnt,
       sum(TRY_CAST(regexp_extract(call_seconds,
           '^[ \t\n\x0B\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0B\f\r]*\z', 1) AS DOUBLE)) AS call_time
FROM ranked WHERE rn = 1
GROUP BY user_id, people_id, other_mobile, yearmonth
