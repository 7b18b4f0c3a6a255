-- Order relationships between existing USERID and ORDERID nodes.
-- uses: edge_order, graph_nodes
SELECT 'USERID:' || CAST(userid AS VARCHAR) AS src, 'ORDERID:' || CAST(orderid AS VARCHAR) AS dst,
       'USERID_ORDERID' AS type, CAST(1735689600 AS BIGINT) AS create_time
FROM edge_order
WHERE 'USERID:' || CAST(userid AS VARCHAR) IN (SELECT id FROM graph_nodes)
  AND 'ORDERID:' || CAST(orderid AS VARCHAR) IN (SELECT id FROM graph_nodes)
