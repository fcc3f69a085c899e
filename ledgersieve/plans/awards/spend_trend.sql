-- Spend per calendar month.
SELECT
    date_trunc('month', start_date_parsed)::DATE AS month_start,
    sum(award_amount)::DECIMAL(28, 2) AS total_spend,
    count(*) AS award_count
FROM ${silver_awards_build}
WHERE start_date_parsed IS NOT NULL
GROUP BY ALL
