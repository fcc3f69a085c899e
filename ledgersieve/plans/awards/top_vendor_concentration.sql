-- The share of the top 5% of recipients.
WITH totals AS (
    SELECT
        count(*) AS vendor_count,
        sum(total_spend)::DECIMAL(28, 2) AS whole,
        count(*) FILTER (is_top) AS top_count,
        (sum(total_spend) FILTER (is_top))::DECIMAL(28, 2) AS part
    FROM (
        SELECT *, rank <= greatest(1, count(*) OVER () // 20) AS is_top
        FROM ${vendor_concentration_audit})
)
SELECT
    vendor_count, whole AS total_spend, top_count, part AS top_spend,
    ${rounded_percent} AS top_share_pct
FROM totals
