-- Candidates, customers and share per age group and source.
SELECT c.AgeGroup, k.candidate_source, COUNT(*) AS candidates, COUNT(DISTINCT k.CustomerID) AS customers,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY c.AgeGroup) AS share
FROM candidates k LEFT JOIN customers_with_age_group c ON c.CustomerID = k.CustomerID
GROUP BY c.AgeGroup, k.candidate_source
