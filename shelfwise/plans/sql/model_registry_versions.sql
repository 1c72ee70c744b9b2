-- Registered versions with the latest usable value of each metric.
SELECT r.model_id, r.landing_folder, r.version, r.run_id, r.alias, r.registered_at,
       (SELECT CAST(i.value AS DOUBLE) FROM model_run_items i
        WHERE i.kind = 'metric' AND regexp_full_match(i.value, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND i.run_id = r.run_id AND i.name = 'auc'
        ORDER BY i.logged_at DESC NULLS LAST, CAST(i.value AS DOUBLE) DESC LIMIT 1) AS auc,
       (SELECT CAST(i.value AS DOUBLE) FROM model_run_items i
        WHERE i.kind = 'metric' AND regexp_full_match(i.value, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND i.run_id = r.run_id AND i.name = 'recall_at_10'
        ORDER BY i.logged_at DESC NULLS LAST, CAST(i.value AS DOUBLE) DESC LIMIT 1) AS recall_at_10,
       (SELECT CAST(i.value AS DOUBLE) FROM model_run_items i
        WHERE i.kind = 'metric' AND regexp_full_match(i.value, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND i.run_id = r.run_id AND i.name = 'precision_at_10'
        ORDER BY i.logged_at DESC NULLS LAST, CAST(i.value AS DOUBLE) DESC LIMIT 1) AS precision_at_10,
       (SELECT CAST(i.value AS DOUBLE) FROM model_run_items i
        WHERE i.kind = 'metric' AND regexp_full_match(i.value, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND i.run_id = r.run_id AND i.name = 'hit_rate_at_10'
        ORDER BY i.logged_at DESC NULLS LAST, CAST(i.value AS DOUBLE) DESC LIMIT 1) AS hit_rate_at_10
FROM model_registry r
