-- Products and their share per price band.
SELECT price_band, CAST(COUNT(*) AS BIGINT) AS count,
       round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM product_price_bands), 1) AS percentage
FROM product_price_bands GROUP BY price_band
