-- The weeks in which one buyer's small orders to one vendor reach the approval limit.
WITH small AS (
    SELECT vendor_id, requested_by, po_date::DATE AS ordered_on, po_amount
    FROM ${silver_orders}
    WHERE po_amount > 0 AND po_amount < 10000
)
SELECT
    vendor_id, requested_by, window_end,
    min(ordered_on) AS first_date,
    count(*) AS order_count,
    sum(po_amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT vendor_id, requested_by, ordered_on AS window_end FROM small)
JOIN small USING (vendor_id, requested_by)
WHERE window_end - ordered_on BETWEEN 0 AND 6
GROUP BY ALL
HAVING total_amount >= 10000
