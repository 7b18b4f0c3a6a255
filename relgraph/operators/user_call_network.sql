-- Calls from user to user, each number belonging to whoever registered it last before the call.
-- uses: dated_calls
WITH held AS (
    SELECT mobile, user_id AS callee, id, TRY_CAST(regexp_extract(cre_dt, '^([+-]?[0-9]+)(\.[0-9]*)?\z', 1) AS BIGINT) AS since
    FROM register_info WHERE regexp_full_match(mobile, '1[0-9]{10}') AND user_id IS NOT NULL
), c AS MATERIALIZED (SELECT row_number() OVER () AS i, * FROM dated_calls
), traced AS (
    SELECT c.*, callee, row_number() OVER (PARTITION BY i ORDER BY since DESC, id DESC) AS rank
    FROM c JOIN held ON mobile = other_mobile AND since <= t
)
SELECT user_id, callee, count(*) AS calls, sum(seconds) AS call_time, max(t) AS last_call
FROM traced WHERE rank = 1 AND callee IS DISTINCT FROM user_id GROUP BY user_id, callee
