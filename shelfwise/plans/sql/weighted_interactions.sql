-- The weighted_interactions table.
SELECT * FROM weighted_interactions
