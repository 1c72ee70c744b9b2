-- Pairs purchased at or after the feature cutoff.
SELECT * FROM labels_from_feature_cutoff
