-- The documents with invalid lines, or that do not balance in all or within a month.
WITH lines AS (
    SELECT *, sum(signed) OVER (PARTITION BY document_id, date_trunc('month', posted_at)) AS monthly
    FROM ${judged_lines}
    WHERE document_id IS NOT NULL
)
SELECT
    document_id,
    count(*) AS line_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    coalesce(sum(amount) FILTER (is_valid AND side = 'D'), 0)::DECIMAL(28, 2) AS debit_total,
    coalesce(sum(amount) FILTER (is_valid AND side = 'C'), 0)::DECIMAL(28, 2) AS credit_total,
    (debit_total - credit_total)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN invalid_count > 0 THEN 'invalid_lines'
        WHEN difference <> 0 THEN 'unbalanced'
        WHEN bool_or(monthly <> 0) THEN 'split_period'
    END AS status
FROM lines
GROUP BY document_id
HAVING status IS NOT NULL
