-- Distinct users of registration and order edges.
-- uses: edge_custinfo, edge_order
SELECT DISTINCT userid FROM (SELECT userid FROM edge_custinfo UNION ALL SELECT userid FROM edge_order)
