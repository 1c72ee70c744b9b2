-- Incremental-run explanation text of each serving candidate.
SELECT CustomerID, ProductID, CASE WHEN joined = '' THEN 'Personalized ranking' ELSE joined END AS reason
FROM (
  SELECT CustomerID, ProductID,
         concat_ws(', ',
           CASE WHEN src_trending = 1 THEN 'Trending' END,
           CASE WHEN is_discounted = 1 THEN 'Discounted' END,
           CASE WHEN src_brand_affinity = 1 THEN 'Brand preference' END,
           CASE WHEN src_same_category = 1 THEN 'Same category' END,
           CASE WHEN src_fbt = 1 THEN 'Frequently bought together' END,
           CASE WHEN src_location = 1 THEN 'Popular in your location' END,
           CASE WHEN src_age_group = 1 THEN 'Popular in your age group' END) AS joined
  FROM serving_feature_rows
)
