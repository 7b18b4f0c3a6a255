-- Registration edges: rows whose raw mobile is exactly 1 and ten ASCII digits.
SELECT user_id AS userid, mobile AS phone
FROM register_info
WHERE regexp_full_match(mobile, '1[0-9]{10}')
