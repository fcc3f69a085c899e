-- The first ten entries.
SELECT * FROM ${silver_entries} ORDER BY je_id LIMIT 10
