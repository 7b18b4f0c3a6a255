-- One row per element of the cleaned owner list, empty elements kept.
-- uses: normalize_owner_phones
SELECT userid, phones, contact_name, contact_phone, createtime, lastmodifytime,
       unnest(string_split(phone, ',')) AS phone
FROM normalize_owner_phones WHERE phone IS NOT NULL
