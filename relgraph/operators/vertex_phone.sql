-- Distinct phone texts at any end of registration, contact and call edges.
-- uses: edge_custinfo, edge_contact, edge_call
SELECT DISTINCT phone FROM (
    SELECT phone FROM edge_custinfo
    UNION ALL SELECT phone FROM edge_contact
    UNION ALL SELECT contact_phone FROM edge_contact
    UNION ALL SELECT phone FROM edge_call
    UNION ALL SELECT other_mobile FROM edge_call
)
