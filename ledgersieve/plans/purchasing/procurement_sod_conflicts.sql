-- The users with several duties on one order.
WITH involved AS (
    SELECT po_id, requested_by AS user_id FROM fact_purchase_order
    UNION SELECT po_id, approved_by FROM fact_purchase_order
    UNION SELECT po_id, received_by FROM fact_goods_receipt
    UNION SELECT po_id, entered_by FROM fact_invoice
), duties AS (
    SELECT
        po_id, user_id,
        coalesce(requested_by = user_id, false) AS requested,
        coalesce(approved_by = user_id, false) AS approved,
        EXISTS (FROM fact_goods_receipt r WHERE r.po_id = o.po_id AND received_by = user_id)
            AS received,
        EXISTS (FROM fact_invoice i WHERE i.po_id = o.po_id AND entered_by = user_id) AS invoiced,
        po_amount
    FROM ${silver_orders} o JOIN involved USING (po_id)
)
SELECT
    * EXCLUDE (po_amount),
    requested::INTEGER + approved::INTEGER + received::INTEGER + invoiced::INTEGER AS duty_count,
    po_amount
FROM duties
WHERE duty_count >= 2
