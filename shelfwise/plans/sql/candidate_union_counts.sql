-- Rows and distinct pairs per source in the uncapped bag union.
SELECT candidate_source, CAST(COUNT(*) AS BIGINT) AS candidate_rows,
       CAST(COUNT(DISTINCT (CustomerID, ProductID)) AS BIGINT) AS distinct_pairs
FROM candidate_union GROUP BY candidate_source
