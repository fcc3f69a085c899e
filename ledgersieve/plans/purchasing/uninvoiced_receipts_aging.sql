-- Per vendor and age, what was received but not billed at the end of 2025.
WITH billed AS (
    SELECT po_id, sum(invoice_amount) AS billed
    FROM ${silver_invoices}
    WHERE invoice_date::DATE <= DATE '2025-12-31'
    GROUP BY ALL
), received AS (
    SELECT
        po_id, gr_amount, (DATE '2025-12-31' - gr_date::DATE)::INTEGER AS age,
        sum(gr_amount) OVER (PARTITION BY po_id ORDER BY gr_date, gr_id) AS so_far
    FROM ${silver_receipts}
    WHERE gr_amount > 0 AND gr_date::DATE <= DATE '2025-12-31'
), unbilled AS (
    SELECT vendor_id, age, least(gr_amount, so_far - greatest(coalesce(billed, 0), 0)) AS rest
    FROM received LEFT JOIN billed USING (po_id) LEFT JOIN fact_purchase_order USING (po_id)
)
SELECT
    vendor_id, count(*) AS receipt_count, max(age) AS oldest_age_days,
    sum(rest)::DECIMAL(28, 2) AS open_total,
    sum(if(age <= 30, rest, 0))::DECIMAL(28, 2) AS open_0_30,
    sum(if(age BETWEEN 31 AND 60, rest, 0))::DECIMAL(28, 2) AS open_31_60,
    sum(if(age BETWEEN 61 AND 90, rest, 0))::DECIMAL(28, 2) AS open_61_90,
    sum(if(age > 90, rest, 0))::DECIMAL(28, 2) AS open_91_plus
FROM unbilled
WHERE rest > 0
GROUP BY vendor_id
