-- 30 equal-width bins of recency-weighted pair scores.
WITH v AS (SELECT recency_weighted_score AS v FROM weighted_interactions WHERE recency_weighted_score IS NOT NULL),
st AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st WHERE lo0 IS NOT NULL),
c AS (SELECT least(CAST(floor(30 * (v - lo) / (hi - lo)) AS BIGINT) + 1, 30) AS bin, COUNT(*) AS n
      FROM v, r GROUP BY 1)
SELECT CAST(b.range + 1 AS INTEGER) AS bin, lo + b.range * ((hi - lo) / 30) AS bin_start,
       lo + (b.range + 1) * ((hi - lo) / 30) AS bin_end, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM range(30) b CROSS JOIN r LEFT JOIN c ON c.bin = b.range + 1
