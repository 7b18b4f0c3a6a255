-- Registrations bound by column name.
SELECT id, user_id, mobile, city, province, cre_dt, updated_at FROM register_info
