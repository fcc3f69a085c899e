-- Each vendor's orders, invoices and exceptions.
WITH ordered AS (
    SELECT
        *,
        NOT EXISTS (FROM ${silver_receipts} r WHERE r.po_id = o.po_id AND gr_amount IS NOT NULL)
            AS unreceived
    FROM ${silver_orders} o
), billed AS (
    SELECT
        invoice_id, i.vendor_id,
        o.po_id IS NULL AS unordered,
        invoice_amount::DECIMAL(19, 2) - po_amount AS variance
    FROM ${silver_invoices} i LEFT JOIN ordered o ON o.po_id = i.po_id
), ordering AS (
    SELECT
        vendor_id, is_high_risk_flag,
        count(po_id) AS order_count,
        coalesce(sum(po_amount), 0)::DECIMAL(28, 2) AS order_total,
        count(*) FILTER (po_amount >= 9500 AND po_amount < 10000) AS below_threshold_count,
        count(*) FILTER (unreceived) AS no_receipt_count
    FROM dim_vendor LEFT JOIN ordered USING (vendor_id)
    GROUP BY ALL
), billing AS (
    SELECT
        vendor_id,
        count(invoice_id) AS invoice_count,
        count(*) FILTER (unordered) AS no_po_count,
        count(*) FILTER (abs(variance) > 0.01) AS mismatch_count,
        coalesce(sum(variance) FILTER (variance > 0.01), 0)::DECIMAL(28, 2) AS overbilled_total
    FROM dim_vendor LEFT JOIN billed USING (vendor_id)
    GROUP BY ALL
)
SELECT * FROM ordering JOIN billing USING (vendor_id)
