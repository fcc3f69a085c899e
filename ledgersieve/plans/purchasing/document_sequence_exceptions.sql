-- The invoices dated before their order or its first receipt.
SELECT
    invoice_id, po_id, po_date, first_gr_date, invoice_date,
    coalesce(invoice_date::DATE < po_date::DATE, false) AS before_order,
    coalesce(invoice_date::DATE < first_gr_date::DATE, false) AS before_receipt
FROM fact_invoice
JOIN fact_purchase_order USING (po_id)
LEFT JOIN (SELECT po_id, min(gr_date) AS first_gr_date FROM fact_goods_receipt GROUP BY ALL)
    USING (po_id)
WHERE before_order OR before_receipt
