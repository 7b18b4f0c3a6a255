-- Distinct order ids.
-- uses: edge_order
SELECT DISTINCT orderid FROM edge_order
