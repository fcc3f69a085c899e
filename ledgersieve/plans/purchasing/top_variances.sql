-- The fifteen largest overbillings.
SELECT
    (row_number() OVER (ORDER BY variance_amount DESC, po_id, invoice_id))::INTEGER AS position,
    po_id, invoice_id, po_amount, invoice_amount, variance_amount, variance_pct
FROM ${three_way_match_audit}
QUALIFY position <= 15
