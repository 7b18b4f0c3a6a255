-- Address-book rows whose owner list is only mobiles after light cleaning.
-- uses: scan_contact_info
SELECT * FROM scan_contact_info
WHERE regexp_full_match(regexp_replace(phones, '[ \t\n\x0B\f\r]+|^,|,\z|\+86', '', 'g'), '1[0-9]{10}(,1[0-9]{10})*')
