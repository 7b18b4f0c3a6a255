-- One row per repeated call: lowest call_type first (NULL first), then the other columns.
SELECT user_id, people_id, other_mobile, other_address, call_start, call_seconds, call_type,
       call_address, address, reciprocal_in
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, people_id, other_mobile, call_start, call_seconds
        ORDER BY call_type NULLS FIRST, other_address NULLS FIRST, call_address NULLS FIRST,
                 address NULLS FIRST, reciprocal_in NULLS FIRST) AS rn
    FROM call_detail
) WHERE rn = 1
