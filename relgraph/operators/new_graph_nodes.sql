-- Current nodes the store does not hold.
-- uses: graph_nodes
SELECT id, label, number FROM graph_nodes WHERE id NOT IN (SELECT id FROM node_store)
