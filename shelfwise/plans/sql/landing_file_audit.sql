-- Every landed row per delivery file: rejected for a null in a required column, kept as
-- the row of its silver table, or replaced by another one.
WITH landed AS (
  SELECT 'shopper_feed' AS feed, source_file, CustomerID IS NULL AS rejected FROM shopper_feed
  UNION ALL SELECT 'catalog_feed', source_file, ProductID IS NULL FROM catalog_feed
  UNION ALL SELECT 'shop_events', source_file,
                   CustomerID IS NULL OR ProductID IS NULL OR InteractionType IS NULL OR EventTime IS NULL FROM shop_events
), kept AS (
  SELECT 'shopper_feed' AS feed, MAX(source_file) AS source_file FROM customers_clean GROUP BY CustomerID
  UNION ALL SELECT 'catalog_feed', source_file FROM (
    SELECT source_file, row_number() OVER (PARTITION BY ProductID
                                           ORDER BY LastUpdated DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM products_clean) WHERE rn = 1
  UNION ALL SELECT 'shop_events', source_file FROM sales_dedup
), kept_per_file AS (
  SELECT feed, source_file, COUNT(*) AS n FROM kept GROUP BY feed, source_file
)
SELECT l.feed, l.source_file, COUNT(*) AS landed_rows, COUNT(*) FILTER (WHERE l.rejected) AS rejected_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE l.rejected) - COALESCE(MAX(k.n), 0) AS replaced_rows, COALESCE(MAX(k.n), 0) AS kept_rows
FROM landed l LEFT JOIN kept_per_file k ON k.feed = l.feed AND k.source_file = l.source_file
GROUP BY l.feed, l.source_file
