-- Per order: the borrower's contact numbers and how many of them other borrowers registered.
-- uses: edge_contact, edge_custinfo
WITH book AS (SELECT DISTINCT user_id, contact_phone FROM edge_contact),
borrower_phones AS (
    SELECT DISTINCT userid, phone FROM edge_custinfo WHERE userid IN (SELECT user_id FROM loan_order)
), counted AS (
    SELECT b.user_id, count(DISTINCT b.contact_phone) AS contacts, count(DISTINCT p.phone) AS borrower_contacts
    FROM book b LEFT JOIN borrower_phones p ON p.phone = b.contact_phone AND p.userid <> b.user_id
    GROUP BY b.user_id
)
SELECT o.id AS orderid, o.user_id AS userid, coalesce(c.contacts, 0) AS contacts,
       coalesce(c.borrower_contacts, 0) AS borrower_contacts, c.borrower_contacts / c.contacts AS share
FROM loan_order o LEFT JOIN counted c ON c.user_id = o.user_id
