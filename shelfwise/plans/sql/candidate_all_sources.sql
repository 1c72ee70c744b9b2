-- Every source that proposes each final candidate.
SELECT *, src_same_category + src_brand_affinity + src_fbt + src_age_group + src_trending + src_location AS num_sources
FROM (
  SELECT k.CustomerID, k.ProductID,
         MAX(CASE WHEN u.candidate_source = 'user_history' THEN 1 ELSE 0 END) AS src_user_history,
         MAX(CASE WHEN u.candidate_source = 'same_category' THEN 1 ELSE 0 END) AS src_same_category,
         MAX(CASE WHEN u.candidate_source = 'brand_affinity' THEN 1 ELSE 0 END) AS src_brand_affinity,
         MAX(CASE WHEN u.candidate_source = 'fbt' THEN 1 ELSE 0 END) AS src_fbt,
         MAX(CASE WHEN u.candidate_source = 'age_group' THEN 1 ELSE 0 END) AS src_age_group,
         MAX(CASE WHEN u.candidate_source = 'trending' THEN 1 ELSE 0 END) AS src_trending,
         MAX(CASE WHEN u.candidate_source = 'discount' THEN 1 ELSE 0 END) AS src_discount,
         MAX(CASE WHEN u.candidate_source = 'location' THEN 1 ELSE 0 END) AS src_location
  FROM candidates k JOIN candidate_union u ON u.CustomerID = k.CustomerID AND u.ProductID = k.ProductID
  GROUP BY k.CustomerID, k.ProductID
)
