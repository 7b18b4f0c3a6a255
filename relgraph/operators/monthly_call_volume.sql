-- Deduplicated valid calls per month: calls, callers, caller pairs and hours.
-- uses: calls_by_month
SELECT yearmonth, CAST(sum(cnt) AS BIGINT) AS calls, count(DISTINCT user_id) AS callers,
       count(*) AS pairs, sum(call_time) / 3600.0 AS hours
FROM calls_by_month
GROUP BY yearmonth
