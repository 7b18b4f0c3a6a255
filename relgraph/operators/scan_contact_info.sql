-- Address-book entries bound by column name.
SELECT userid, phones, contact_name, contact_phone, createtime, lastmodifytime FROM contact_info
