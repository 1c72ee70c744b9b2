-- The last run before as_of, or the configured start.
SELECT COALESCE((SELECT MAX(run_ts) FROM rec_log WHERE run_ts < TIMESTAMP '2026-01-12 00:00:00'),
                TIMESTAMP '2026-01-06 00:00:00') AS run_start
