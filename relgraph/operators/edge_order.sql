-- Order edges: every loan order row.
SELECT user_id AS userid, id AS orderid
FROM loan_order
