-- Ranking quality of the rule score on the validation rows.
WITH scored AS (
  SELECT CustomerID, ProductID, label,
         round(CAST(0.30 * src_trending + 0.25 * is_discounted + 0.20 * src_brand_affinity + 0.10 * src_fbt
               + 0.10 * src_same_category + 0.05 * src_location + 0.05 * src_age_group + 0.05 * num_sources
               AS DOUBLE), 9) AS s
  FROM valid_rows
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY s DESC, ProductID ASC) AS rn FROM scored
),
per_customer AS (
  SELECT CustomerID, SUM(label) AS positives, SUM(CASE WHEN rn <= 10 THEN label ELSE 0 END) AS hits
  FROM ranked GROUP BY CustomerID HAVING SUM(label) > 0
),
by_score AS (
  SELECT s, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY s
),
cumulative AS (
  SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS below FROM by_score
),
auc AS (
  SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
              THEN CAST(SUM(pos * (below + 0.5 * neg)) AS DOUBLE) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
  FROM cumulative
)
SELECT CAST(COUNT(*) AS BIGINT) AS customers, (SELECT auc FROM auc) AS auc,
       AVG(hits / positives) AS recall_at_10, AVG(hits / 10.0) AS precision_at_10,
       AVG(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_10
FROM per_customer
