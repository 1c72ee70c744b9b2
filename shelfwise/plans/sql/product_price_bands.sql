-- The product_price_bands table.
SELECT * FROM product_price_bands
