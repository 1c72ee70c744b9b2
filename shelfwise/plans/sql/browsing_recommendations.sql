-- Customers who never bought: products bought together with the ones they saw, then the popular list.
WITH seen AS (
  SELECT DISTINCT CustomerID, ProductID FROM sales_enriched
  WHERE CustomerID NOT IN (SELECT CustomerID FROM purchases)
), partners AS (
  SELECT ProductID_A AS ProductID, ProductID_B AS partner, together_orders FROM frequently_bought_together
  UNION ALL SELECT ProductID_B, ProductID_A, together_orders FROM frequently_bought_together
), scored AS (
  SELECT CustomerID, partner AS ProductID, SUM(together_orders) AS score
  FROM seen JOIN partners USING (ProductID) GROUP BY CustomerID, partner
), popular AS (
  SELECT ProductID, row_number() OVER (ORDER BY ProductRating DESC NULLS LAST, ReviewsCount DESC NULLS LAST, ProductID) AS place
  FROM product_features QUALIFY place <= 10
), listed AS (
  SELECT CustomerID, ProductID, score, 0 AS place FROM scored
  UNION ALL SELECT c.CustomerID, p.ProductID, 0, p.place FROM (SELECT DISTINCT CustomerID FROM seen) c, popular p
  WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.CustomerID = c.CustomerID AND s.ProductID = p.ProductID)
)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, place, ProductID) AS INTEGER) AS rank,
       ProductID, CAST(score AS BIGINT) AS score
FROM listed QUALIFY rank <= 10
