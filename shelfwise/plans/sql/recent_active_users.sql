-- Customers active in the 7 days before as_of and after inference start.
SELECT DISTINCT CustomerID FROM sales_enriched
WHERE EventTime >= TIMESTAMP '2026-01-05 00:00:00' AND EventTime > TIMESTAMP '2026-01-06 00:00:00'
