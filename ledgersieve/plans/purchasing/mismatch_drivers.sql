-- Mismatches per vendor, category and approver.
WITH memberships AS (
    SELECT
        variance,
        unnest(['vendor', 'category', 'approver']) AS dimension,
        unnest([vendor_id::VARCHAR, category, approved_by::VARCHAR]) AS member
    FROM ${compared_invoices} LEFT JOIN dim_vendor USING (vendor_id)
), totals AS (
    SELECT
        dimension, member,
        count(*) AS whole,
        count(*) FILTER (abs(variance) > 0.01) AS part,
        (sum(variance) FILTER (abs(variance) > 0.01))::DECIMAL(28, 2) AS total_variance
    FROM memberships
    GROUP BY ALL
)
SELECT
    dimension, member, whole AS invoice_count, part AS mismatch_count,
    ${rounded_percent} AS mismatch_pct, total_variance
FROM totals
WHERE part > 0
