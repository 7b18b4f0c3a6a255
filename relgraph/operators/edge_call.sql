-- Call edges per user, own phone and other number.
-- uses: call_pair_stats
SELECT user_id, people_id AS phone, other_mobile, total_cnt, month_cnt, month_call_cnt, month_call_hours
FROM call_pair_stats
