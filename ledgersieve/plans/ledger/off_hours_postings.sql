-- The entries posted on weekends or at night.
SELECT je_id, je_datetime, account, amount, created_by, source, is_weekend, is_after_hours
FROM ${marked_entries}
WHERE is_weekend OR is_after_hours
