-- Registrations whose raw mobile is exactly 1 and ten ASCII digits.
-- uses: scan_register_info
SELECT * FROM scan_register_info WHERE regexp_full_match(mobile, '1[0-9]{10}')
