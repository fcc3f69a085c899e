-- The vendors whose largest invoice is at least ten times their second largest.
WITH vendors AS (
    SELECT
        vendor_id,
        first(invoice_id ORDER BY invoice_amount DESC, invoice_id) AS invoice_id,
        max(invoice_amount) AS part,
        list(invoice_amount ORDER BY invoice_amount DESC)[2] AS second_amount,
        second_amount::DECIMAL(28, 2) * 100 AS whole
    FROM ${silver_invoices}
    WHERE vendor_id IS NOT NULL AND invoice_amount > 0
    GROUP BY vendor_id
)
SELECT
    vendor_id, invoice_id, part AS invoice_amount, second_amount, ${rounded_percent} AS size_factor
FROM vendors
WHERE part >= second_amount::DECIMAL(28, 2) * 10
