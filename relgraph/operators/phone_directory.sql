-- Per listed number: owners, the name most owners use, its users and class, and owners who call it a broker.
-- uses: edge_contact
WITH votes AS (
    SELECT contact_phone, contact_name, any_value(relation) AS relation, count(DISTINCT user_id) AS n
    FROM edge_contact WHERE contact_name <> '' GROUP BY contact_phone, contact_name
), best AS (
    SELECT *, row_number() OVER (PARTITION BY contact_phone ORDER BY n DESC, encode(contact_name)) AS place FROM votes
)
SELECT e.contact_phone, count(DISTINCT e.user_id) AS owners, any_value(b.contact_name) AS contact_name,
       coalesce(any_value(b.n), 0) AS name_owners, any_value(b.relation) AS relation,
       count(DISTINCT CASE WHEN e.relation = 7 THEN e.user_id END) AS broker_owners
FROM edge_contact e LEFT JOIN best b ON b.contact_phone = e.contact_phone AND b.place = 1
GROUP BY e.contact_phone
