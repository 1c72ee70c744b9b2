-- The 50 products with the largest quantity over all event types.
SELECT ProductID, MAX(ProductName) AS ProductName, CAST(SUM(Quantity) AS BIGINT) AS total_quantity
FROM sales_enriched GROUP BY ProductID
ORDER BY total_quantity DESC NULLS LAST, ProductID ASC LIMIT 50
