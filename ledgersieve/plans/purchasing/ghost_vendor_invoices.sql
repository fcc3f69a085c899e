-- The invoices from high-risk vendors or without an order.
SELECT
    invoice_id, i.po_id, i.vendor_id, invoice_amount,
    coalesce(is_high_risk_flag, false) AS is_high_risk_vendor,
    o.po_id IS NULL AS has_no_po
FROM ${silver_invoices} i
LEFT JOIN dim_vendor v ON v.vendor_id = i.vendor_id
LEFT JOIN fact_purchase_order o ON o.po_id = i.po_id
WHERE is_high_risk_vendor OR has_no_po
