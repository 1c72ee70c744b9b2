-- The trending_products table.
SELECT * FROM trending_products
