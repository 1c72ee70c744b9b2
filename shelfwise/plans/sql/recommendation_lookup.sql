-- JSON answer per lookup request from the customer's latest stored list.
SELECT q.request_id, q.CustomerID,
       CASE WHEN s.CustomerID IS NULL
            THEN '{"customer_id":' || COALESCE(CAST(q.CustomerID AS VARCHAR), 'null')
                 || ',"recommendations":[],"message":"No recommendations available for this user"}'
            ELSE '{"customer_id":' || CAST(q.CustomerID AS VARCHAR) || ',"recommendations":['
                 || array_to_string(list_transform(list_slice(s.recommendations, 1, 10),
                                                   lambda x: json_merge_patch('{}', to_json(x))), ',') || ']}'
       END AS response
FROM lookup_requests q
LEFT JOIN (SELECT * FROM rec_log l
           WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log r WHERE r.CustomerID = l.CustomerID)) s
  ON s.CustomerID = q.CustomerID
