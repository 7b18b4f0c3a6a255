-- One labelled node per non-NULL vertex key.
-- uses: vertex_userid, vertex_orderid, vertex_phone
SELECT 'USERID:' || CAST(userid AS VARCHAR) AS id, 'USERID' AS label, CAST(userid AS VARCHAR) AS number
FROM vertex_userid WHERE userid IS NOT NULL
UNION ALL
SELECT 'ORDERID:' || CAST(orderid AS VARCHAR), 'ORDERID', CAST(orderid AS VARCHAR)
FROM vertex_orderid WHERE orderid IS NOT NULL
UNION ALL
SELECT 'PHONE:' || phone, 'PHONE', phone FROM vertex_phone WHERE phone IS NOT NULL
