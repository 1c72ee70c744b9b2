-- Events and distinct customers per day and lower-cased type.
SELECT CAST(EventTime AS DATE) AS event_date, lower(InteractionType) AS interaction_type,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS customers
FROM sales_enriched GROUP BY 1, 2
