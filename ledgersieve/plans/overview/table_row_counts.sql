-- The rows of each raw table.
SELECT 'bronze_awards' AS table_name, count(*) AS row_count FROM bronze_awards
UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_purchase_order', count(*) FROM fact_purchase_order
UNION ALL SELECT 'fact_goods_receipt', count(*) FROM fact_goods_receipt
UNION ALL SELECT 'fact_invoice', count(*) FROM fact_invoice
UNION ALL SELECT 'fact_journal_entry', count(*) FROM fact_journal_entry
