-- Each invoice's status once every document has arrived.
SELECT
    invoice_id, i.po_id, invoice_amount, po_amount,
    coalesce(receipts, 0) AS receipt_count,
    (invoice_amount::DECIMAL(19, 2) - po_amount)::DECIMAL(19, 2) AS variance_amount,
    CASE
        WHEN o.po_id IS NULL THEN 'no_order'
        WHEN variance_amount IS NULL THEN 'no_amount'
        WHEN abs(variance_amount) > 0.01 THEN 'mismatch'
        WHEN receipt_count = 0 THEN 'awaiting_receipt'
        ELSE 'matched' END AS status
FROM ${silver_invoices} i
LEFT JOIN ${silver_orders} o ON o.po_id = i.po_id
LEFT JOIN (SELECT po_id, count(gr_amount) AS receipts FROM ${silver_receipts} GROUP BY ALL) r
    ON r.po_id = i.po_id
