-- The goods receipts with amounts in cents.
SELECT * REPLACE (TRY_CAST(gr_amount::VARCHAR AS DECIMAL(18, 2)) AS gr_amount)
FROM fact_goods_receipt
