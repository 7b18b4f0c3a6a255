-- Contact names without ASCII-parenthesised notes and characters outside the kept set.
SELECT userid, phones, contact_name, contact_phone, createtime, lastmodifytime,
       regexp_replace(
           regexp_replace(contact_name, '\([^\n\r\x{85}\x{2028}\x{2029}]*?\)', '', 'g'),
           '[^a-zA-Z0-9\x{2E80}-\x{9FFF}]|[\x{2F01}\x{2F02}\x{3001}\x{3002}\x{3008}-\x{300B}\x{4E00}]', '', 'g')
           AS clean_name
FROM contact_info
