-- The self-approved entries.
SELECT * FROM ${silver_entries} WHERE created_by = approved_by
