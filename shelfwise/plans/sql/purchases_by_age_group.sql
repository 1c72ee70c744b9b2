-- Purchases per known age group.
SELECT AgeGroup, CAST(SUM(purchase_count) AS BIGINT) AS purchases
FROM agegroup_popular_products WHERE AgeGroup IS NOT NULL GROUP BY AgeGroup
