-- Every landed sales row, unchanged.
SELECT * FROM shop_events
