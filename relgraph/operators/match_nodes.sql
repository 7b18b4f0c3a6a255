-- The PHONE node numbered 17100001111, if present.
-- uses: graph_nodes
SELECT id, label, number FROM graph_nodes WHERE label = 'PHONE' AND number = '17100001111'
