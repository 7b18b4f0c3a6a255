-- Users who share an own number, also through other users, with their orders together.
-- uses: edge_custinfo
WITH RECURSIVE own AS (
    SELECT userid, phone FROM edge_custinfo WHERE userid IS NOT NULL
    UNION SELECT user_id, people_id FROM call_detail WHERE user_id IS NOT NULL AND regexp_full_match(people_id, '1[0-9]{10}')
), linked AS (SELECT DISTINCT a.userid AS a, b.userid AS b FROM own a JOIN own b ON a.phone = b.phone AND a.userid <> b.userid
), users AS (
    SELECT user_id AS userid FROM register_info WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM loan_order WHERE user_id IS NOT NULL UNION SELECT user_id FROM call_detail WHERE user_id IS NOT NULL
), reached AS (
    SELECT userid, userid AS other FROM users UNION SELECT r.userid, l.b FROM reached r JOIN linked l ON l.a = r.other
), people AS (SELECT userid, min(other) AS person FROM reached GROUP BY userid
), spent AS (
    SELECT person, count(DISTINCT p.userid) AS accounts, count(o.id) AS orders,
           CAST(sum(TRY_CAST(trim(o.amount) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS amount
    FROM people p LEFT JOIN loan_order o ON o.user_id = p.userid GROUP BY person
)
SELECT userid, person, accounts, orders, amount FROM people JOIN spent USING (person)
