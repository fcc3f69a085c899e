-- The orders and the combinations in each class of exception.
SELECT
    (SELECT count(*) FROM fact_purchase_order) AS po_count,
    (SELECT count(*) FROM ${missing_receipts}) AS missing_receipt_count,
    (SELECT count(*) FROM ${missing_invoices}) AS missing_invoice_count,
    (SELECT count(*) FROM ${three_way_match_audit}) AS mismatch_count
