-- The twenty other numbers called by the most distinct users.
-- uses: edge_call
SELECT CAST(row_number() OVER (ORDER BY n_callers DESC, total_calls DESC, other_mobile) AS INTEGER) AS rank,
       other_mobile, n_callers, total_calls
FROM (
    SELECT other_mobile, count(DISTINCT user_id) AS n_callers, CAST(sum(total_cnt) AS BIGINT) AS total_calls
    FROM edge_call GROUP BY other_mobile
)
ORDER BY rank LIMIT 20
