-- Mismatches per five-point band. A band's start is the highest of the bounds that is reached.
WITH banded AS (
    SELECT
        *,
        (SELECT coalesce(max(bound), -100)::INTEGER FROM range(-100, 101, 5) bounds(bound)
            WHERE po_amount::DECIMAL(28, 2) * bound::TINYINT <= variance * 100) AS band_start
    FROM ${compared_invoices}
    WHERE abs(variance) > 0.01 AND po_amount > 0
), totals AS (
    SELECT
        band_start,
        count(*) AS part,
        sum(count(*)) OVER () AS whole,
        count(DISTINCT vendor_id) AS vendor_count,
        sum(variance)::DECIMAL(28, 2) AS total_variance
    FROM banded
    GROUP BY band_start
)
SELECT
    band_start, part AS mismatch_count, vendor_count, total_variance,
    ${rounded_percent} AS share_pct
FROM totals
