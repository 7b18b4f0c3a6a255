-- Stored nodes the current graph no longer has.
-- uses: graph_nodes
SELECT id, min(label) AS label, min(number) AS number, count(*) AS copies, min(create_time) AS first_created
FROM node_store WHERE id NOT IN (SELECT id FROM graph_nodes)
GROUP BY id
