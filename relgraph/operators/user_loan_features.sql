-- One feature row per non-NULL graph user.
-- uses: vertex_userid, edge_custinfo, edge_contact, edge_call
SELECT u.userid,
    (SELECT count(*) FROM loan_order o WHERE o.user_id = u.userid) AS orders,
    (SELECT CAST(sum(TRY_CAST(trim(o.amount) AS DECIMAL(18,2))) AS DECIMAL(20,2))
       FROM loan_order o WHERE o.user_id = u.userid) AS total_amount,
    (SELECT count(DISTINCT phone) FROM edge_custinfo c WHERE c.userid = u.userid) AS phones,
    (SELECT count(DISTINCT contact_phone) FROM edge_contact k WHERE k.user_id = u.userid) AS contacts,
    (SELECT count(DISTINCT contact_phone) FROM edge_contact k WHERE k.user_id = u.userid AND relation = 7)
        AS broker_contacts,
    (SELECT count(DISTINCT other_mobile) FROM edge_call e WHERE e.user_id = u.userid) AS called,
    (SELECT CAST(coalesce(sum(total_cnt), 0) AS BIGINT) FROM edge_call e WHERE e.user_id = u.userid) AS calls
FROM vertex_userid u WHERE u.userid IS NOT NULL
