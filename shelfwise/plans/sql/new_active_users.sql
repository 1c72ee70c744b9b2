-- Customers with an event after the high-water mark.
SELECT DISTINCT CustomerID FROM sales_enriched
WHERE EventTime > COALESCE((SELECT MAX(run_ts) FROM rec_log WHERE run_ts < TIMESTAMP '2026-01-12 00:00:00'),
                           TIMESTAMP '2026-01-06 00:00:00')
