-- The user_price_profile table.
SELECT * FROM user_price_profile
