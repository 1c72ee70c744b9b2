-- Rows per value of each control, with no other control set.
SELECT 'run_ts' AS facet, strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM latest_log_items GROUP BY 2
UNION ALL
SELECT 'reason', reason, CAST(COUNT(*) AS BIGINT) FROM latest_log_items GROUP BY 2
UNION ALL
SELECT 'customer', CAST(CustomerID AS VARCHAR), CAST(COUNT(*) AS BIGINT) FROM latest_log_items GROUP BY 2
