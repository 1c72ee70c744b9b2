-- The global popular list for every cold customer.
WITH top AS (
  SELECT ProductID, ProductName, Brand,
         row_number() OVER (ORDER BY ProductRating DESC NULLS LAST, ReviewsCount DESC NULLS LAST, ProductID) AS rn
  FROM product_features
), list AS (
  SELECT list({'product_id': ProductID, 'product_name': ProductName, 'brand': Brand, 'score': 0.0::DOUBLE,
               'reason': 'Popular products for new users'} ORDER BY rn) AS recommendations
  FROM top WHERE rn <= 10
)
SELECT c.CustomerID, list.recommendations, 'COLD_CONTEXTUAL' AS recommendation_type
FROM silver_customers c, list
WHERE NOT EXISTS (SELECT 1 FROM sales_enriched s WHERE s.CustomerID = c.CustomerID)
