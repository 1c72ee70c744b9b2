-- Rows per recommendation type in the latest run.
SELECT recommendation_type, CAST(COUNT(*) AS BIGINT) AS user_count
FROM rec_log WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log) GROUP BY recommendation_type
