-- Each order against the totals of its receipts and invoices.
WITH received AS (
    SELECT po_id, count(*) AS receipts, sum(gr_amount)::DECIMAL(28, 2) AS received_total
    FROM ${silver_receipts}
    GROUP BY ALL
), invoiced AS (
    SELECT po_id, count(*) AS invoices, sum(invoice_amount)::DECIMAL(28, 2) AS invoiced_total
    FROM ${silver_invoices}
    GROUP BY ALL
)
SELECT
    po_id, po_amount,
    coalesce(receipts, 0) AS receipt_count, received_total,
    coalesce(invoices, 0) AS invoice_count, invoiced_total,
    CASE
        WHEN o.po_id IS NULL THEN 'no_order'
        WHEN po_amount IS NULL THEN 'no_order_amount'
        WHEN invoiced_total IS NULL THEN 'no_invoice'
        WHEN received_total IS NULL THEN 'no_receipt'
        WHEN abs(invoiced_total - po_amount) > 0.01 THEN 'invoice_variance'
        WHEN abs(received_total - po_amount) > 0.01 THEN 'receipt_variance'
        ELSE 'matched' END AS status
FROM ${silver_orders} o FULL JOIN received USING (po_id) FULL JOIN invoiced USING (po_id)
WHERE po_id IS NOT NULL
