-- The totals of four reports over the log, with their labels as text.
SELECT 'coverage_by_type' AS report, recommendation_type AS label, COUNT(*) AS total
FROM rec_log WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log) GROUP BY recommendation_type
UNION ALL
SELECT 'monthly_recommended_users', strftime(date_trunc('month', run_ts), '%Y-%m-%d'), COUNT(*) FROM rec_log GROUP BY 2
UNION ALL
SELECT * FROM (
  SELECT 'top_recommended_products', item.product_name, COUNT(*)
  FROM (SELECT unnest(recommendations) AS item FROM rec_log WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log))
  GROUP BY item.product_name ORDER BY COUNT(*) DESC, item.product_name ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'reason_distribution', item.reason, COUNT(*)
FROM (SELECT unnest(recommendations) AS item FROM rec_log WHERE run_ts = (SELECT MAX(run_ts) FROM rec_log))
GROUP BY item.reason
