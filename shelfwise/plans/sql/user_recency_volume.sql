-- Engagement volume and whole days since the last interaction per customer.
SELECT CustomerID, CAST(SUM(interaction_events) AS BIGINT) AS total_interactions,
       MAX(last_interaction_ts) AS last_interaction,
       CAST(floor(date_diff('second', MAX(last_interaction_ts), TIMESTAMP '2026-01-12 00:00:00') / 86400.0) AS BIGINT)
         AS days_since_last_interaction
FROM weighted_interactions GROUP BY CustomerID
