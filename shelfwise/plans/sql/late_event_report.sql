-- Rows, late rows and the largest delay per landing day.
SELECT CAST(landed_at AS DATE) AS landing_date, CAST(COUNT(*) AS BIGINT) AS landed_rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('microsecond', EventTime, landed_at) / 3600000000.0 > 24) AS BIGINT)
         AS late_rows,
       MAX(date_diff('microsecond', EventTime, landed_at) / 3600000000.0) AS max_delay_hours
FROM shop_events WHERE EventTime IS NOT NULL GROUP BY 1
