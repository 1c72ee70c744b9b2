-- The user_product_interactions table.
SELECT * FROM user_product_interactions
