-- Each customer's latest list as JSON text (null fields left out).
SELECT CustomerID AS customer_id,
       '[' || array_to_string(list_transform(recommendations, lambda x: json_merge_patch('{}', to_json(x))), ',') || ']'
         AS recommendations,
       run_ts AS generated_at
FROM rec_log l
WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log r WHERE r.CustomerID = l.CustomerID)
