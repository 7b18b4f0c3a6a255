-- Phones tied to two or more distinct users.
-- uses: edge_custinfo, edge_contact, edge_call
WITH links AS (
    SELECT userid AS user_id, phone FROM edge_custinfo
    UNION SELECT user_id, phone FROM edge_contact
    UNION SELECT user_id, phone FROM edge_call
)
SELECT phone, count(*) AS n_users, list_sort(list(user_id)) AS users
FROM links WHERE user_id IS NOT NULL AND phone IS NOT NULL
GROUP BY phone HAVING count(*) >= 2
