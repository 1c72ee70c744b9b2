-- The candidates_fbt table.
SELECT * FROM candidates_fbt
