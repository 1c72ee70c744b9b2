-- The active_users table.
SELECT * FROM active_users
