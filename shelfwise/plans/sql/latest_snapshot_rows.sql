-- The five newest log rows.
SELECT * FROM rec_log ORDER BY run_ts DESC, CustomerID ASC LIMIT 5
