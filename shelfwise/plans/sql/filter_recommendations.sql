-- With no control set, every current item is kept.
SELECT CustomerID, product_name, reason, run_ts FROM latest_log_items
