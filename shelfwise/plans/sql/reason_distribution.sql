-- Items per whole reason text in the latest run.
SELECT reason, CAST(COUNT(*) AS BIGINT) AS count FROM latest_run_items GROUP BY reason
