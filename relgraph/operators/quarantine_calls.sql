-- Call records the call-edge filter drops, with the reason.
-- uses: scan_call_detail
SELECT *, CASE WHEN other_mobile IS NULL THEN 'missing'
               WHEN NOT regexp_full_match(other_mobile, '1[0-9]{10}') THEN 'not_mobile'
               ELSE 'service_prefix' END AS reason
FROM scan_call_detail
WHERE other_mobile IS NULL OR NOT regexp_full_match(other_mobile, '1[0-9]{10}') OR starts_with(other_mobile, '10')
