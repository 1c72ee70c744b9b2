-- The ten most recommended product names in the latest run.
SELECT product_name AS product, CAST(COUNT(*) AS BIGINT) AS recommendation_count
FROM latest_run_items GROUP BY product_name
ORDER BY recommendation_count DESC, product ASC NULLS LAST LIMIT 10
