-- The distinct ledger lines with amounts in cents, and whether each is valid.
SELECT
    *,
    CASE side WHEN 'D' THEN amount WHEN 'C' THEN -amount END AS signed,
    document_id IS NOT NULL AND posted_at IS NOT NULL AND account IS NOT NULL
        AND signed IS NOT NULL AS is_valid
FROM (
    SELECT DISTINCT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount)
    FROM fact_journal_line)
