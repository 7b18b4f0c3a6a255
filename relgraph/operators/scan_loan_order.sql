-- Loan orders bound by column name.
SELECT id, user_id, amount, create_at, update_at FROM loan_order
