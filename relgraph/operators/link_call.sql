-- Call relationships from own phone node to other phone node.
-- uses: edge_call, graph_nodes
SELECT 'PHONE:' || phone AS src, 'PHONE:' || other_mobile AS dst, 'PHONE_PHONE_CALL' AS type,
       CAST(1735689600 AS BIGINT) AS create_time, total_cnt, month_cnt, month_call_cnt, month_call_hours
FROM edge_call
WHERE 'PHONE:' || phone IN (SELECT id FROM graph_nodes)
  AND 'PHONE:' || other_mobile IN (SELECT id FROM graph_nodes)
