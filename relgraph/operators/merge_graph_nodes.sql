-- Stored nodes merged with the current graph: earliest stored time, or the load time for new nodes.
-- uses: graph_nodes
SELECT label || ':' || number AS id, label, number, coalesce(min(create_time), 1735689600) AS create_time
FROM (
    SELECT label, number, create_time FROM node_store
    UNION ALL SELECT label, number, NULL::BIGINT FROM graph_nodes
)
GROUP BY label, number
