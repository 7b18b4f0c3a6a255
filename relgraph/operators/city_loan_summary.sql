-- Loan volume per borrower registration city (city of the user's latest registration row).
WITH latest AS (
    SELECT user_id, city FROM (
        SELECT user_id, city, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS rn
        FROM register_info WHERE user_id IS NOT NULL
    ) WHERE rn = 1
), cities AS (
    SELECT user_id, nullif(regexp_replace(city, '^[ \t]+|[ \t]+\z', '', 'g'), '') AS city FROM latest
)
SELECT c.city, count(DISTINCT o.user_id) AS borrowers, count(*) AS orders,
       CAST(sum(TRY_CAST(trim(o.amount) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS amount
FROM loan_order o LEFT JOIN cities c ON o.user_id = c.user_id
GROUP BY c.city
