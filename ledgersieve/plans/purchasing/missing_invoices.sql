-- The combinations without an invoiced amount.
SELECT * FROM ${three_way_join} WHERE invoice_amount IS NULL
