-- Pairs of users whose books share at least five contact numbers (brute force over all pairs).
-- uses: edge_contact
WITH books AS (SELECT DISTINCT user_id, contact_phone FROM edge_contact)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
FROM books a JOIN books b ON a.contact_phone = b.contact_phone AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= 5
