-- The combinations whose invoice is more than a cent off the order.
SELECT
    * EXCLUDE (part, whole),
    part::DECIMAL(19, 2) AS variance_amount,
    ${rounded_percent} AS variance_pct
FROM (
    SELECT *, invoice_amount::DECIMAL(19, 2) - po_amount AS part, po_amount AS whole
    FROM ${three_way_join})
WHERE abs(part) > 0.01
