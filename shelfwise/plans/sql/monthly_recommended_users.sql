-- Daily counts summed by month.
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month,
       CAST(SUM(total_users_recommended) AS BIGINT) AS total_users_recommended
FROM (SELECT CAST(run_ts AS DATE) AS run_date, COUNT(*) AS total_users_recommended FROM rec_log
      GROUP BY CAST(run_ts AS DATE))
GROUP BY 1
