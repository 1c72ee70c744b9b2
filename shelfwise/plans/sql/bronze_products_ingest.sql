-- Every landed product revision row, unchanged.
SELECT * FROM catalog_feed
