-- 50 equal-width bins of each customer's total purchase strength.
WITH v AS (SELECT CAST(SUM(interaction_score) AS DOUBLE) AS v FROM user_product_interactions GROUP BY CustomerID),
st AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st WHERE lo0 IS NOT NULL),
c AS (SELECT least(CAST(floor(50 * (v - lo) / (hi - lo)) AS BIGINT) + 1, 50) AS bin, COUNT(*) AS n
      FROM v, r GROUP BY 1)
SELECT CAST(b.range + 1 AS INTEGER) AS bin, lo + b.range * ((hi - lo) / 50) AS bin_start,
       lo + (b.range + 1) * ((hi - lo) / 50) AS bin_end, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM range(50) b CROSS JOIN r LEFT JOIN c ON c.bin = b.range + 1
