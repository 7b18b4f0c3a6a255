-- Per calling user: distinct valid calls, those with a readable month, active months,
-- the first and last active month, and dated calls per active month.
-- uses: calls_by_month
SELECT user_id,
       CAST(sum(cnt) AS BIGINT) AS calls,
       CAST(coalesce(sum(cnt) FILTER (WHERE yearmonth IS NOT NULL), 0) AS BIGINT) AS dated_calls,
       count(DISTINCT yearmonth) AS months,
       min(yearmonth) AS first_month,
       max(yearmonth) AS last_month,
       CAST(sum(cnt) FILTER (WHERE yearmonth IS NOT NULL) AS DOUBLE)
           / nullif(count(DISTINCT yearmonth), 0) AS calls_per_month
FROM calls_by_month
WHERE user_id IS NOT NULL
GROUP BY user_id
