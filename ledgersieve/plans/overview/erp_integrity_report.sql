-- Nulls and invalid values per column of the four fact tables.
WITH users AS (SELECT user_id FROM dim_user),
vendors AS (SELECT vendor_id FROM dim_vendor),
order_ids AS (SELECT po_id FROM fact_purchase_order),
counts AS (
    SELECT
        'fact_purchase_order' AS table_name,
        count(*) AS row_count,
        ['po_id', 'vendor_id', 'po_date', 'po_amount', 'requested_by', 'approved_by'] AS names,
        [count(po_id), count(vendor_id), count(po_date), count(po_amount), count(requested_by),
            count(approved_by)] AS filled,
        [
            count(po_id) - count(DISTINCT po_id),
            count(vendor_id) FILTER (vendor_id NOT IN (FROM vendors)),
            count(*) FILTER (year(po_date) <> 2025),
            count(*) FILTER (NOT isfinite(po_amount) OR po_amount <= 0),
            count(requested_by) FILTER (requested_by NOT IN (FROM users)),
            count(approved_by) FILTER (approved_by NOT IN (FROM users))
        ] AS invalid
    FROM fact_purchase_order
    UNION ALL
    SELECT
        'fact_goods_receipt',
        count(*),
        ['gr_id', 'po_id', 'gr_date', 'gr_amount', 'received_by'],
        [count(gr_id), count(po_id), count(gr_date), count(gr_amount), count(received_by)],
        [
            count(gr_id) - count(DISTINCT gr_id),
            count(po_id) FILTER (po_id NOT IN (FROM order_ids)),
            count(*) FILTER (year(gr_date) <> 2025),
            count(*) FILTER (NOT isfinite(gr_amount) OR gr_amount <= 0),
            count(received_by) FILTER (received_by NOT IN (FROM users))
        ]
    FROM fact_goods_receipt
    UNION ALL
    SELECT
        'fact_invoice',
        count(*),
        ['invoice_id', 'po_id', 'vendor_id', 'invoice_date', 'invoice_amount', 'entered_by'],
        [count(invoice_id), count(po_id), count(vendor_id), count(invoice_date),
            count(invoice_amount), count(entered_by)],
        [
            count(invoice_id) - count(DISTINCT invoice_id),
            count(po_id) FILTER (po_id NOT IN (FROM order_ids)),
            count(vendor_id) FILTER (vendor_id NOT IN (FROM vendors)),
            count(*) FILTER (year(invoice_date) <> 2025),
            count(*) FILTER (NOT isfinite(invoice_amount) OR invoice_amount <= 0),
            count(entered_by) FILTER (entered_by NOT IN (FROM users))
        ]
    FROM fact_invoice
    UNION ALL
    SELECT
        'fact_journal_entry',
        count(*),
        ['je_id', 'je_datetime', 'account', 'amount', 'created_by', 'approved_by', 'source',
            'description'],
        [count(je_id), count(je_datetime), count(account), count(amount), count(created_by),
            count(approved_by), count(source), count(description)],
        [
            count(je_id) - count(DISTINCT je_id),
            count(*) FILTER (year(je_datetime) <> 2025),
            count(*) FILTER (trim(account, ' ') = ''),
            count(*) FILTER (NOT isfinite(amount) OR amount <= 0),
            count(created_by) FILTER (created_by NOT IN (FROM users)),
            count(approved_by) FILTER (approved_by NOT IN (FROM users)),
            count(*) FILTER (trim(source, ' ') = ''),
            count(*) FILTER (trim(description, ' ') = '')
        ]
    FROM fact_journal_entry
)
SELECT
    table_name, unnest(names) AS column_name, row_count,
    row_count - unnest(filled) AS null_count, unnest(invalid) AS invalid_count
FROM counts
