-- Every order with each of its receipts and invoices.
SELECT o.po_id, po_amount, gr_amount, invoice_amount, invoice_id
FROM ${silver_orders} o
LEFT JOIN ${silver_receipts} r ON r.po_id = o.po_id
LEFT JOIN ${silver_invoices} i ON i.po_id = o.po_id
