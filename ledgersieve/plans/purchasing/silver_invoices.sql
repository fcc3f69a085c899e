-- The invoices with amounts in cents.
SELECT * REPLACE (TRY_CAST(invoice_amount::VARCHAR AS DECIMAL(18, 2)) AS invoice_amount)
FROM fact_invoice
