-- Items bought within seven days after each logged run.
WITH items AS (
  SELECT l.CustomerID, l.run_ts, l.recommendation_type, u.pos, u.item.product_id AS ProductID
  FROM rec_log l, LATERAL (SELECT UNNEST(l.recommendations) AS item, generate_subscripts(l.recommendations, 1) AS pos) u
), hits AS (
  SELECT DISTINCT i.CustomerID, i.run_ts, i.recommendation_type, i.pos
  FROM items i JOIN purchases p ON p.CustomerID = i.CustomerID AND p.ProductID = i.ProductID
  WHERE p.EventTime > i.run_ts AND p.EventTime <= i.run_ts + INTERVAL 7 DAY
), per_row AS (
  SELECT CustomerID, run_ts, recommendation_type, COUNT(*) AS h FROM hits GROUP BY ALL
)
SELECT r.run_ts, r.recommendation_type, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(len(r.recommendations)), 0) AS BIGINT) AS items,
       CAST(COALESCE(SUM(pr.h), 0) AS BIGINT) AS purchased_items,
       CAST(COUNT(pr.h) AS BIGINT) AS customers_with_purchase,
       CAST(COUNT(pr.h) AS DOUBLE) / COUNT(*) AS hit_rate
FROM rec_log r
LEFT JOIN per_row pr ON pr.CustomerID = r.CustomerID AND pr.run_ts = r.run_ts
  AND pr.recommendation_type = r.recommendation_type
GROUP BY r.run_ts, r.recommendation_type
