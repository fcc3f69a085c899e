-- The orders and invoices just under the approval limit.
SELECT *, (10000 - amount)::DECIMAL(18, 2) AS gap_to_limit
FROM (
    SELECT
        'order' AS document_type, po_id AS document_id, vendor_id, po_date AS document_date,
        po_amount AS amount
    FROM ${silver_orders}
    UNION ALL
    SELECT 'invoice', invoice_id, vendor_id, invoice_date, invoice_amount FROM ${silver_invoices})
WHERE amount >= 9500 AND amount < 10000
