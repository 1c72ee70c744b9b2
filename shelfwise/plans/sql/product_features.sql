-- The product_features table.
SELECT * FROM product_features
