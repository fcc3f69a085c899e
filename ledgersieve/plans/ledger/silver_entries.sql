-- The journal with amounts in cents.
SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount) FROM fact_journal_entry
