-- Call records bound by column name.
SELECT user_id, people_id, other_mobile, other_address, call_start, call_seconds, call_type,
       call_address, address, reciprocal_in
FROM call_detail
