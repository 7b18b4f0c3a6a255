-- Loan orders whose user is NULL or has no registration row.
SELECT id, user_id, amount FROM loan_order o
WHERE user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM register_info r WHERE r.user_id = o.user_id)
