-- The purchase orders with amounts in cents.
SELECT * REPLACE (TRY_CAST(po_amount::VARCHAR AS DECIMAL(18, 2)) AS po_amount)
FROM fact_purchase_order
