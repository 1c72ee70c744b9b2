-- Latest event, landing and run, their ages, and events since the run.
WITH run AS (SELECT MAX(run_ts) AS latest_run_ts FROM rec_log WHERE run_ts < TIMESTAMP '2026-01-12 00:00:00')
SELECT MAX(s.EventTime) AS latest_event_ts,
       (SELECT MAX(landed_at) FROM shop_events) AS latest_landed_at,
       (SELECT latest_run_ts FROM run) AS latest_run_ts,
       date_diff('microsecond', MAX(s.EventTime), TIMESTAMP '2026-01-12 00:00:00') / 3600000000.0 AS event_age_hours,
       date_diff('microsecond', (SELECT latest_run_ts FROM run), TIMESTAMP '2026-01-12 00:00:00') / 3600000000.0
         AS run_age_hours,
       CAST(COUNT(*) FILTER (WHERE (SELECT latest_run_ts FROM run) IS NULL
                                OR s.EventTime > (SELECT latest_run_ts FROM run)) AS BIGINT) AS events_since_run
FROM silver_sales s
