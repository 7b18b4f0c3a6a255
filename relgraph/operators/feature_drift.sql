-- Population stability index of each month's orders against those of 2023, per feature.
-- uses: order_features_at_request
WITH dated AS (
    SELECT id AS orderid, TRY_CAST(regexp_extract(create_at, '^([+-]?[0-9]+)(\.[0-9]*)?\z', 1) AS BIGINT) + 28800 AS t
    FROM loan_order WHERE user_id IS NOT NULL
), monthly AS (
    SELECT orderid, CAST(strftime(make_timestamp(t * 1000000), '%Y%m') AS INTEGER) AS yearmonth
    FROM dated WHERE t BETWEEN 1672531200 AND 253402300799
), features AS (
    SELECT orderid, CAST(prior_orders AS DOUBLE) AS prior_orders, CAST(prior_amount AS DOUBLE) AS prior_amount,
           CAST(days_since_prior AS DOUBLE) AS days_since_prior, CAST(contacts AS DOUBLE) AS contacts,
           CAST(broker_contacts AS DOUBLE) AS broker_contacts, CAST(calls_90d AS DOUBLE) AS calls_90d,
           CAST(called_90d AS DOUBLE) AS called_90d
    FROM order_features_at_request
), listed AS (
    SELECT orderid, feature, value FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (
        prior_orders, prior_amount, days_since_prior, contacts, broker_contacts, calls_90d, called_90d))
), placed AS (
    SELECT CASE WHEN yearmonth < 202401 THEN 0 ELSE yearmonth END AS yearmonth, feature,
           CASE WHEN value IS NULL THEN -1 WHEN value < 1 THEN 0
                ELSE length(bin(CAST(floor(value) AS BIGINT))) END AS class
    FROM monthly JOIN listed USING (orderid)
), counts AS (SELECT yearmonth, feature, class, count(*) AS n FROM placed GROUP BY ALL
), months AS (SELECT yearmonth, feature, sum(n) AS orders FROM counts WHERE yearmonth > 0 GROUP BY ALL
), classes AS (
    SELECT DISTINCT m.yearmonth, m.feature, m.orders, c.class
    FROM months m JOIN counts c ON c.feature = m.feature AND c.yearmonth IN (0, m.yearmonth)
), sides AS (
    SELECT k.*, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS base, count(*) OVER w AS kinds, sum(coalesce(b.n, 0)) OVER w AS base_orders
    FROM classes k LEFT JOIN counts a ON a.yearmonth = k.yearmonth AND a.feature = k.feature AND a.class = k.class
    LEFT JOIN counts b ON b.yearmonth = 0 AND b.feature = k.feature AND b.class = k.class
    WINDOW w AS (PARTITION BY k.yearmonth, k.feature)
), shares AS (
    SELECT *, (n + 0.5::DOUBLE) / (orders + 0.5::DOUBLE * kinds) AS a, (base + 0.5::DOUBLE) / (base_orders + 0.5::DOUBLE * kinds) AS b FROM sides
)
SELECT yearmonth, feature, CAST(orders AS BIGINT) AS orders, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL
