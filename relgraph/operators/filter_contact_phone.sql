-- Address-book rows whose contact number is a mobile after removing white space and +86.
-- uses: scan_contact_info
SELECT * FROM scan_contact_info
WHERE regexp_full_match(regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86', '', 'g'), '1[0-9]{10}')
