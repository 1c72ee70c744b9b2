-- The candidates_user_history table.
SELECT * FROM candidates_user_history
