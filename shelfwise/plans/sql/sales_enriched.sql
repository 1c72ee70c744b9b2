-- The sales_enriched table.
SELECT * FROM sales_enriched
