-- The frequently_bought_together table.
SELECT * FROM frequently_bought_together
