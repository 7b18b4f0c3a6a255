-- NULL contact names become the empty string.
-- uses: scan_contact_info
SELECT userid, phones, coalesce(contact_name, '') AS contact_name, contact_phone, createtime, lastmodifytime
FROM scan_contact_info
