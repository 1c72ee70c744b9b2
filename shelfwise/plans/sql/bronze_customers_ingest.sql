-- Every landed customer row, unchanged.
SELECT * FROM shopper_feed
