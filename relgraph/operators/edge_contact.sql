-- Address-book edges: validate raw values, clean, explode the owner list, classify the name.
-- uses: classify_relation
WITH accepted AS (
    SELECT * FROM classify_relation
    WHERE phones IS NOT NULL AND contact_phone IS NOT NULL
      AND NOT starts_with(phones, '10') AND NOT starts_with(contact_phone, '10')
      AND regexp_full_match(regexp_replace(phones, '[ \t\n\x0B\f\r]+|^,|,\z|\+86', '', 'g'),
                            '1[0-9]{10}(,1[0-9]{10})*')
      AND regexp_full_match(regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86', '', 'g'), '1[0-9]{10}')
), exploded AS (
    SELECT unnest(string_split(regexp_replace(phones, '[ \t\n\x0B\f\r]+|^,|,\z|\+86|-', '', 'g'), ',')) AS phone,
           regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86|-', '', 'g') AS contact_phone,
           TRY_CAST(regexp_extract(userid, '^([+-]?[0-9]+)(\.[0-9]*)?\z', 1) AS BIGINT) AS user_id,
           createtime, lastmodifytime, clean_name AS contact_name, relation
    FROM accepted
)
SELECT phone, contact_phone, user_id, createtime, lastmodifytime, contact_name, relation
FROM exploded
WHERE user_id IS NOT NULL AND phone <> contact_phone
