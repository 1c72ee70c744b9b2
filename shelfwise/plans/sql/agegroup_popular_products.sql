-- The agegroup_popular_products table.
SELECT * FROM agegroup_popular_products
