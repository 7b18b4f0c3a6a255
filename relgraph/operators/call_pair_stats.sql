-- Monthly call rows rolled up per caller pair.
-- uses: calls_by_month
SELECT user_id, people_id, other_mobile,
       CAST(sum(cnt) AS BIGINT) AS total_cnt,
       count(*) AS month_cnt,
       CAST(sum(cnt) AS DOUBLE) / count(*) AS month_call_cnt,
       sum(call_time) / 3600.0 AS month_call_hours
FROM calls_by_month
GROUP BY user_id, people_id, other_mobile
