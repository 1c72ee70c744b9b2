-- The user_category_preferences table.
SELECT * FROM user_category_preferences
