-- Orders of users whose address book holds relation-7 contacts.
-- uses: edge_contact
WITH brokers AS (
    SELECT user_id, count(DISTINCT contact_phone) AS broker_contacts
    FROM edge_contact WHERE relation = 7 GROUP BY user_id
)
SELECT o.id AS orderid, o.user_id AS userid, TRY_CAST(trim(o.amount) AS DECIMAL(18,2)) AS amount,
       b.broker_contacts
FROM loan_order o JOIN brokers b ON o.user_id = b.user_id
