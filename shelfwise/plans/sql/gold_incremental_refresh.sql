-- Per landing date and gold table: rows with a new key, rows that changed, and all rows.
-- A purchase counts from the day it first landed, a pair of products from the day its order held both.
WITH bought AS (
  SELECT s.OrderID, s.CustomerID, s.ProductID, p.Category, GREATEST(CAST(s.landed_at AS DATE), DATE '2026-01-05') AS landed
  FROM sales_dedup s LEFT JOIN silver_products p ON s.ProductID = p.ProductID
  WHERE lower(s.InteractionType) = 'purchase'
), items AS (
  SELECT OrderID, ProductID, MIN(landed) AS landed FROM bought WHERE OrderID IS NOT NULL GROUP BY OrderID, ProductID
), touched AS (
  SELECT DISTINCT 'user_product_interactions' AS gold_table, CustomerID AS a, CAST(ProductID AS VARCHAR) AS b, landed FROM bought
  UNION ALL SELECT DISTINCT 'user_category_preferences', CustomerID, Category, landed FROM bought WHERE Category IS NOT NULL
  UNION ALL SELECT DISTINCT 'frequently_bought_together', x.ProductID, CAST(y.ProductID AS VARCHAR), GREATEST(x.landed, y.landed)
            FROM items x JOIN items y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID
), dated AS (
  SELECT *, MIN(landed) OVER (PARTITION BY gold_table, a, b) AS first_landed FROM touched
), days AS (
  SELECT DISTINCT CAST(landed_at AS DATE) AS landing_date FROM shop_events WHERE landed_at >= DATE '2026-01-06'
)
SELECT d.landing_date, t.gold_table,
       COUNT(*) FILTER (WHERE landed = landing_date AND first_landed = landing_date) AS added_rows,
       COUNT(*) FILTER (WHERE landed = landing_date AND first_landed < landing_date) AS changed_rows,
       COUNT(*) FILTER (WHERE landed = first_landed AND landed <= landing_date) AS total_rows
FROM days d CROSS JOIN dated t GROUP BY d.landing_date, t.gold_table
