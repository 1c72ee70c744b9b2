-- The streamed trends equal this batch computation over every landed row.
SELECT CAST(EventTime AS DATE) AS event_date, lower(trim(InteractionType, ' ')) AS interaction_type,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS customers
FROM shop_events WHERE EventTime IS NOT NULL AND InteractionType IS NOT NULL GROUP BY 1, 2
