-- Customers, distinct products and their catalogue share, and mean distinct brands per list, per logged run.
WITH rows AS (
  SELECT run_ts, CAST(COUNT(*) AS BIGINT) AS customers,
         AVG(len(list_filter(list_distinct(list_transform(recommendations, lambda x: x.brand)),
                             lambda b: b IS NOT NULL))) AS avg_distinct_brands
  FROM rec_log GROUP BY run_ts
), listed AS (
  SELECT run_ts, COUNT(DISTINCT pid) AS distinct_products
  FROM (SELECT run_ts, UNNEST(list_transform(recommendations, lambda x: x.product_id)) AS pid FROM rec_log)
  GROUP BY run_ts
)
SELECT r.run_ts, r.customers, CAST(COALESCE(l.distinct_products, 0) AS BIGINT) AS distinct_products,
       CAST(COALESCE(l.distinct_products, 0) AS DOUBLE) / (SELECT COUNT(*) FROM silver_products) AS catalog_share,
       r.avg_distinct_brands
FROM rows r LEFT JOIN listed l ON l.run_ts = r.run_ts
