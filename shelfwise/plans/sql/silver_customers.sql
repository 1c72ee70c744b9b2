-- The silver_customers table.
SELECT * FROM silver_customers
