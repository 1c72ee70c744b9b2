-- The candidates_discount table.
SELECT * FROM candidates_discount
