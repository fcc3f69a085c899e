-- Every account's movements and balances in every month.
WITH lines AS (
    SELECT *, date_trunc('month', posted_at)::DATE AS month_start
    FROM ${judged_lines}
    WHERE is_valid
), months AS (
    SELECT
        account, month_start, count(line_id) AS line_count,
        coalesce(sum(amount) FILTER (side = 'D'), 0)::DECIMAL(28, 2) AS debit_total,
        coalesce(sum(amount) FILTER (side = 'C'), 0)::DECIMAL(28, 2) AS credit_total
    FROM (SELECT DISTINCT account FROM lines)
    CROSS JOIN (SELECT DISTINCT month_start FROM lines)
    LEFT JOIN lines USING (account, month_start)
    GROUP BY ALL
)
SELECT
    account, month_start, line_count,
    (closing - debit_total + credit_total)::DECIMAL(28, 2) AS opening_balance,
    debit_total, credit_total, closing::DECIMAL(28, 2) AS closing_balance
FROM (
    SELECT
        *,
        sum(debit_total - credit_total) OVER (PARTITION BY account ORDER BY month_start) AS closing
    FROM months)
