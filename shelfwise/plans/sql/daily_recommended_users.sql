-- Log rows per run date.
SELECT CAST(run_ts AS DATE) AS run_date, CAST(COUNT(*) AS BIGINT) AS total_users_recommended
FROM rec_log GROUP BY CAST(run_ts AS DATE)
