-- The 18 inputs per candidate pair over all events, recency measured to as_of.
SELECT * FROM serving_feature_rows
