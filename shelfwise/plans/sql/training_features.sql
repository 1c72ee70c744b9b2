-- The 18 inputs per candidate pair at the feature cutoff.
SELECT * FROM training_feature_rows
