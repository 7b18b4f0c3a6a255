-- Distinct numbers each phone vertex lists, is listed by, calls and is called by.
-- uses: vertex_phone, edge_contact, edge_call
SELECT v.phone,
    (SELECT count(DISTINCT c.contact_phone) FROM edge_contact c WHERE c.phone = v.phone) AS contact_out,
    (SELECT count(DISTINCT c.phone) FROM edge_contact c WHERE c.contact_phone = v.phone) AS contact_in,
    (SELECT count(DISTINCT k.other_mobile) FROM edge_call k WHERE k.phone = v.phone) AS call_out,
    (SELECT count(DISTINCT k.phone) FROM edge_call k WHERE k.other_mobile = v.phone) AS call_in
FROM vertex_phone v WHERE v.phone IS NOT NULL
