-- Orders of users who know each other, at most a day apart, with all that such links connect.
-- uses: edge_custinfo, edge_contact, edge_call
WITH RECURSIVE named AS (
    SELECT user_id AS a, contact_phone AS phone FROM edge_contact UNION SELECT user_id, other_mobile FROM edge_call
), known AS (
    SELECT a, userid AS b FROM named JOIN edge_custinfo USING (phone) WHERE a <> userid
    UNION SELECT userid, a FROM named JOIN edge_custinfo USING (phone) WHERE a <> userid
), orders AS (
    SELECT DISTINCT id, user_id, TRY_CAST(trim(amount) AS DECIMAL(18,2)) AS amount,
           TRY_CAST(regexp_extract(create_at, '^([+-]?[0-9]+)(\.[0-9]*)?\z', 1) AS BIGINT) AS t
    FROM loan_order
), links AS (
    SELECT DISTINCT o.id AS a, p.id AS b
    FROM orders o JOIN known k ON k.a = o.user_id JOIN orders p ON p.user_id = k.b AND p.t BETWEEN o.t - 86400 AND o.t + 86400
), reached AS (
    SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
), groups AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id
), totals AS (
    SELECT group_id, count(*) AS orders, count(DISTINCT user_id) AS users, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
    FROM groups JOIN orders USING (id) GROUP BY group_id
)
SELECT o.id AS orderid, o.user_id AS userid, group_id, t.orders, t.users, t.amount
FROM groups JOIN orders o USING (id) JOIN totals t USING (group_id)
