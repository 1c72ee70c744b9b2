-- Final candidates: one row per pair, first source wins, each customer's 200 lowest ids.
SELECT * FROM candidates
