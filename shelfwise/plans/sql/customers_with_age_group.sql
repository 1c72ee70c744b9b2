-- The customers_with_age_group table.
SELECT * FROM customers_with_age_group
