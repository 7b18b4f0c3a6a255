-- Contact number without white space, +86 and hyphens.
-- uses: scan_contact_info
SELECT *, regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86|-', '', 'g') AS contact_phone_clean
FROM scan_contact_info
