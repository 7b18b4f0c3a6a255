-- Registration relationships between existing USERID and PHONE nodes.
-- uses: edge_custinfo, graph_nodes
SELECT 'USERID:' || CAST(userid AS VARCHAR) AS src, 'PHONE:' || phone AS dst,
       'USERID_PHONE_CUSTINFO' AS type, CAST(1735689600 AS BIGINT) AS create_time
FROM edge_custinfo
WHERE 'USERID:' || CAST(userid AS VARCHAR) IN (SELECT id FROM graph_nodes)
  AND 'PHONE:' || phone IN (SELECT id FROM graph_nodes)
