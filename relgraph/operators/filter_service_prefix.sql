-- Call records whose raw other number does not start with 10 (NULL dropped).
-- uses: scan_call_detail
SELECT * FROM scan_call_detail WHERE NOT starts_with(other_mobile, '10')
