-- Owner list without white space, +86, hyphens and an outer comma.
-- uses: scan_contact_info
SELECT *, regexp_replace(phones, '[ \t\n\x0B\f\r]+|^,|,\z|\+86|-', '', 'g') AS phone FROM scan_contact_info
