-- Features of the feature cutoff, with rows of customers active in [feature cutoff, validation cutoff)
-- replaced or added by their features at the validation cutoff.
SELECT * FROM (
  SELECT s.* FROM training_feature_rows s
  WHERE NOT EXISTS (
    SELECT 1 FROM late_feature_rows u
    WHERE u.CustomerID = s.CustomerID AND u.ProductID = s.ProductID
      AND u.CustomerID IN (SELECT CustomerID FROM sales_enriched
                           WHERE EventTime >= TIMESTAMP '2025-12-01 00:00:00'
                             AND EventTime < TIMESTAMP '2025-12-20 00:00:00'))
  UNION ALL
  SELECT u.* FROM late_feature_rows u
  WHERE u.CustomerID IN (SELECT CustomerID FROM sales_enriched
                         WHERE EventTime >= TIMESTAMP '2025-12-01 00:00:00'
                           AND EventTime < TIMESTAMP '2025-12-20 00:00:00')
)
