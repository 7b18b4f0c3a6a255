-- Owner elements that differ from the cleaned contact number.
-- uses: explode_owner_phones
SELECT *, regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86|-', '', 'g') AS contact_phone_clean
FROM explode_owner_phones
WHERE phone <> regexp_replace(contact_phone, '[ \t\n\x0B\f\r]+|\+86|-', '', 'g')
