-- Items of each customer's latest run.
SELECT CustomerID, product_name, reason, run_ts FROM latest_log_items
