-- Feature and label tables over the candidates: training features at the feature
-- cutoff 2025-12-01, features at the validation cutoff 2025-12-20, and serving
-- features over all events measured to as_of 2026-01-12.
pair_counts_at_feature_cutoff AS (
  SELECT CustomerID, ProductID,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'view') AS BIGINT) AS user_views,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'add_to_cart') AS BIGINT) AS user_carts,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'purchase') AS BIGINT) AS user_purchases,
         MAX(EventTime) AS last_ts
  FROM sales_enriched WHERE EventTime < TIMESTAMP '2025-12-01 00:00:00'
  GROUP BY CustomerID, ProductID
),
pair_counts_at_valid_cutoff AS (
  SELECT CustomerID, ProductID,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'view') AS BIGINT) AS user_views,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'add_to_cart') AS BIGINT) AS user_carts,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'purchase') AS BIGINT) AS user_purchases,
         MAX(EventTime) AS last_ts
  FROM sales_enriched WHERE EventTime < TIMESTAMP '2025-12-20 00:00:00'
  GROUP BY CustomerID, ProductID
),
pair_counts_all AS (
  SELECT CustomerID, ProductID,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'view') AS BIGINT) AS user_views,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'add_to_cart') AS BIGINT) AS user_carts,
         CAST(COUNT(*) FILTER (WHERE lower(InteractionType) = 'purchase') AS BIGINT) AS user_purchases,
         MAX(EventTime) AS last_ts
  FROM sales_enriched
  GROUP BY CustomerID, ProductID
),
static_features AS (
  SELECT c.CustomerID, c.ProductID,
         CASE WHEN c.candidate_source = 'same_category' THEN 1 ELSE 0 END AS src_same_category,
         CASE WHEN c.candidate_source = 'brand_affinity' THEN 1 ELSE 0 END AS src_brand_affinity,
         CASE WHEN c.candidate_source = 'fbt' THEN 1 ELSE 0 END AS src_fbt,
         CASE WHEN c.candidate_source = 'trending' THEN 1 ELSE 0 END AS src_trending,
         CASE WHEN c.candidate_source = 'age_group' THEN 1 ELSE 0 END AS src_age_group,
         CASE WHEN c.candidate_source = 'location' THEN 1 ELSE 0 END AS src_location,
         COALESCE(pf.ProductRating, 0.0) AS ProductRating,
         CAST(COALESCE(pf.ReviewsCount, 0) AS INTEGER) AS ReviewsCount,
         COALESCE(pf.DiscountPercent, 0.0) AS DiscountPercent,
         COALESCE(ln(1 + pf.ReviewsCount), 0.0) AS log_reviews,
         CASE WHEN pf.DiscountPercent > 0 THEN 1 ELSE 0 END AS is_discounted,
         COALESCE(cu.AvgReviewRating, 0.0) AS AvgReviewRating,
         CASE cu.AgeGroup WHEN '18-24' THEN 1 WHEN '25-34' THEN 2 WHEN '35-44' THEN 3 WHEN '45-54' THEN 4
                          WHEN '55-64' THEN 5 ELSE 0 END AS age_group_encoded
  FROM candidates c
  LEFT JOIN product_features pf ON pf.ProductID = c.ProductID
  LEFT JOIN customers_with_age_group cu ON cu.CustomerID = c.CustomerID
),
training_feature_rows AS (
  SELECT s.CustomerID, s.ProductID, src_same_category, src_brand_affinity, src_fbt, src_trending, src_age_group,
         src_location, COALESCE(n.user_views, 0) AS user_views, COALESCE(n.user_carts, 0) AS user_carts,
         COALESCE(n.user_purchases, 0) AS user_purchases,
         CASE WHEN date_diff('day', CAST(n.last_ts AS DATE), DATE '2025-12-01') <= 7 THEN 1 ELSE 0 END
           AS recent_7d_interaction,
         ProductRating, ReviewsCount, DiscountPercent, log_reviews, is_discounted, AvgReviewRating,
         age_group_encoded,
         src_same_category + src_brand_affinity + src_fbt + src_trending + src_age_group + src_location AS num_sources
  FROM static_features s
  LEFT JOIN pair_counts_at_feature_cutoff n ON n.CustomerID = s.CustomerID AND n.ProductID = s.ProductID
),
late_feature_rows AS (
  SELECT s.CustomerID, s.ProductID, src_same_category, src_brand_affinity, src_fbt, src_trending, src_age_group,
         src_location, COALESCE(n.user_views, 0) AS user_views, COALESCE(n.user_carts, 0) AS user_carts,
         COALESCE(n.user_purchases, 0) AS user_purchases,
         CASE WHEN date_diff('day', CAST(n.last_ts AS DATE), DATE '2025-12-20') <= 7 THEN 1 ELSE 0 END
           AS recent_7d_interaction,
         ProductRating, ReviewsCount, DiscountPercent, log_reviews, is_discounted, AvgReviewRating,
         age_group_encoded,
         src_same_category + src_brand_affinity + src_fbt + src_trending + src_age_group + src_location AS num_sources
  FROM static_features s
  LEFT JOIN pair_counts_at_valid_cutoff n ON n.CustomerID = s.CustomerID AND n.ProductID = s.ProductID
),
serving_feature_rows AS (
  SELECT s.CustomerID, s.ProductID, src_same_category, src_brand_affinity, src_fbt, src_trending, src_age_group,
         src_location, COALESCE(n.user_views, 0) AS user_views, COALESCE(n.user_carts, 0) AS user_carts,
         COALESCE(n.user_purchases, 0) AS user_purchases,
         CASE WHEN date_diff('day', CAST(n.last_ts AS DATE), DATE '2026-01-12') <= 7 THEN 1 ELSE 0 END
           AS recent_7d_interaction,
         ProductRating, ReviewsCount, DiscountPercent, log_reviews, is_discounted, AvgReviewRating,
         age_group_encoded,
         src_same_category + src_brand_affinity + src_fbt + src_trending + src_age_group + src_location AS num_sources
  FROM static_features s
  LEFT JOIN pair_counts_all n ON n.CustomerID = s.CustomerID AND n.ProductID = s.ProductID
),
labels_from_feature_cutoff AS (
  SELECT DISTINCT CustomerID, ProductID, 1 AS label FROM purchases WHERE EventTime >= TIMESTAMP '2025-12-01 00:00:00'
),
labels_train_window AS (
  SELECT DISTINCT CustomerID, ProductID, 1 AS label FROM purchases
  WHERE EventTime >= TIMESTAMP '2025-12-01 00:00:00' AND EventTime < TIMESTAMP '2025-12-20 00:00:00'
),
labels_valid_window AS (
  SELECT DISTINCT CustomerID, ProductID, 1 AS label FROM purchases WHERE EventTime >= TIMESTAMP '2025-12-20 00:00:00'
),
labelled_rows AS (
  SELECT f.*, COALESCE(l.label, 0) AS label
  FROM training_feature_rows f
  LEFT JOIN labels_from_feature_cutoff l ON l.CustomerID = f.CustomerID AND l.ProductID = f.ProductID
),
train_rows AS (
  SELECT f.*, COALESCE(l.label, 0) AS label
  FROM training_feature_rows f
  LEFT JOIN labels_train_window l ON l.CustomerID = f.CustomerID AND l.ProductID = f.ProductID
),
valid_rows AS (
  SELECT f.*, COALESCE(l.label, 0) AS label
  FROM training_feature_rows f
  LEFT JOIN labels_valid_window l ON l.CustomerID = f.CustomerID AND l.ProductID = f.ProductID
),
serving_rule_scores AS (
  SELECT CustomerID, ProductID,
         0.30 * src_trending + 0.25 * is_discounted + 0.20 * src_brand_affinity + 0.10 * src_fbt
         + 0.10 * src_same_category + 0.05 * src_location + 0.05 * src_age_group + 0.05 * num_sources AS rule_score
  FROM serving_feature_rows
),
latest_log_items AS (
  SELECT l.CustomerID, u.item.product_name AS product_name, u.item.reason AS reason, l.run_ts
  FROM (SELECT *, MAX(run_ts) OVER (PARTITION BY CustomerID) AS latest FROM rec_log) l,
       LATERAL (SELECT UNNEST(l.recommendations) AS item) u
  WHERE l.run_ts = l.latest
),
latest_run_items AS (
  SELECT u.item.product_name AS product_name, u.item.reason AS reason
  FROM (SELECT * FROM rec_log WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log)) l,
       LATERAL (SELECT UNNEST(l.recommendations) AS item) u
)
