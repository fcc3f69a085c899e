-- The entries for a multiple of 1,000.
SELECT je_id, je_datetime, account, amount, created_by, source FROM ${marked_entries} WHERE is_round
