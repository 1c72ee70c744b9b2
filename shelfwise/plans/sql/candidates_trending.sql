-- The candidates_trending table.
SELECT * FROM candidates_trending
