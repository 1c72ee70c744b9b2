-- Cutoffs counted back in exact days from the latest clean event.
SELECT max_event_ts, max_event_ts - INTERVAL 30 DAY AS feature_cutoff, max_event_ts - INTERVAL 7 DAY AS valid_cutoff
FROM (SELECT MAX(EventTime) AS max_event_ts FROM silver_sales)
