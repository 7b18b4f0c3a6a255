-- Distinct valid calls with a readable start, in epoch seconds.
-- uses: dedup_calls
SELECT * FROM (
    SELECT user_id, people_id, other_mobile,
           CAST(epoch(TRY_CAST(replace(left(call_start, 19), 'T', ' ') AS TIMESTAMP)) AS BIGINT) - 28800 AS t,
           TRY_CAST(regexp_extract(call_seconds,
               '^[ \t\n\x0B\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0B\f\r]*\z', 1) AS DOUBLE) AS seconds
    FROM dedup_calls
    WHERE regexp_full_match(other_mobile, '1[0-9]{10}') AND NOT starts_with(other_mobile, '10')
      AND regexp_full_match(call_start,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}\+08:00)')
) WHERE t IS NOT NULL
