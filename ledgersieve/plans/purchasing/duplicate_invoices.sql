-- The invoices that repeat a vendor's amount within 30 days.
SELECT
    invoice_id, vendor_id, invoice_date, invoice_amount,
    lag(invoice_id) OVER history AS prev_invoice_id,
    (invoice_date::DATE - lag(invoice_date::DATE) OVER history)::INTEGER AS days_since_prev,
    coalesce(po_id = lag(po_id) OVER history, false) AS same_po
FROM ${silver_invoices}
WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_amount > 0
WINDOW history AS (PARTITION BY vendor_id, invoice_amount ORDER BY invoice_date, invoice_id)
QUALIFY days_since_prev <= 30
