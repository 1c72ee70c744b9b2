-- Known customers without any event.
SELECT CustomerID FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_enriched s WHERE s.CustomerID = c.CustomerID)
