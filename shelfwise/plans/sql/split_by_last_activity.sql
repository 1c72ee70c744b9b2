-- Labelled rows split by each customer's last activity.
SELECT l.*, CASE WHEN a.last_ts >= TIMESTAMP '2025-12-20 00:00:00' THEN 'valid' ELSE 'train' END AS split
FROM labelled_rows l
LEFT JOIN (SELECT CustomerID, MAX(EventTime) AS last_ts FROM sales_enriched GROUP BY CustomerID) a
  ON a.CustomerID = l.CustomerID
