-- The silver_products table.
SELECT * FROM silver_products
