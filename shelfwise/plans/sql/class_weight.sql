-- Positive-class weight of the training snapshot.
SELECT positives, negatives,
       CASE WHEN positives = 0 THEN NULL ELSE least(negatives / positives, 300.0) END AS positive_weight
FROM (SELECT CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
             CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives FROM train_rows)
