-- The combinations without a received amount.
SELECT * FROM ${three_way_join} WHERE gr_amount IS NULL
