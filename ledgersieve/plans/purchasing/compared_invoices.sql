-- Each invoice's variance from its order, with the order's columns.
SELECT o.*, invoice_id, invoice_amount::DECIMAL(19, 2) - po_amount AS variance
FROM ${silver_orders} o JOIN ${silver_invoices} USING (po_id)
WHERE variance IS NOT NULL
