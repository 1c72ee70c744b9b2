-- Batch explanation text of each serving candidate.
SELECT CustomerID, ProductID,
       CASE WHEN joined = '' THEN CASE WHEN recent_7d_interaction = 1 THEN 'Based on your recent activity'
                                       ELSE 'General popularity' END
            ELSE joined END AS reason
FROM (
  SELECT CustomerID, ProductID, recent_7d_interaction,
         concat_ws(', ',
           CASE WHEN src_brand_affinity = 1 THEN 'Based on your brand preference' END,
           CASE WHEN src_same_category = 1 THEN 'From categories you like' END,
           CASE WHEN src_fbt = 1 THEN 'Frequently bought together with your past purchases' END,
           CASE WHEN src_trending = 1 THEN 'Trending among users' END,
           CASE WHEN is_discounted = 1 THEN 'Currently on discount' END,
           CASE WHEN src_location = 1 THEN 'Popular in your location' END,
           CASE WHEN src_age_group = 1 THEN 'Popular among similar age group' END) AS joined
  FROM serving_feature_rows
)
