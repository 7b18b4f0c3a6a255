-- Per calling user, how many called numbers are in the user's own book.
-- uses: edge_call, edge_contact
WITH called AS (SELECT DISTINCT user_id, other_mobile FROM edge_call),
     book AS (SELECT DISTINCT user_id, contact_phone FROM edge_contact)
SELECT c.user_id, count(*) AS called, count(b.contact_phone) AS in_book,
       count(b.contact_phone) / count(*) AS share
FROM called c LEFT JOIN book b ON c.user_id = b.user_id AND c.other_mobile = b.contact_phone
GROUP BY c.user_id
