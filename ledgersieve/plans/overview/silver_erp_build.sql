-- The size, keys, width and control total of each silver ERP table.
SELECT
    'silver_dim_vendor' AS table_name, count(*) AS row_count,
    count(DISTINCT vendor_id) AS key_count,
    7 AS column_count, NULL::DECIMAL(28, 2) AS control_total
FROM dim_vendor
UNION ALL
SELECT 'silver_dim_user', count(*), count(DISTINCT user_id), 4, NULL FROM dim_user
UNION ALL
SELECT
    'silver_fact_purchase_order', count(*), count(DISTINCT po_id), 6, sum(po_amount)::DECIMAL(28, 2)
FROM ${silver_orders}
UNION ALL
SELECT
    'silver_fact_goods_receipt', count(*), count(DISTINCT gr_id), 5, sum(gr_amount)::DECIMAL(28, 2)
FROM ${silver_receipts}
UNION ALL
SELECT
    'silver_fact_invoice', count(*), count(DISTINCT invoice_id), 6,
    sum(invoice_amount)::DECIMAL(28, 2)
FROM ${silver_invoices}
UNION ALL
SELECT 'silver_fact_journal_entry', count(*), count(DISTINCT je_id), 8, sum(amount)::DECIMAL(28, 2)
FROM ${silver_entries}
