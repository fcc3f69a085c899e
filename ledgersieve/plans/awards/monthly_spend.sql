-- Spend per month of the year.
SELECT
    month(start_date_parsed)::INTEGER AS month,
    sum(award_amount)::DECIMAL(28, 2) AS total_spend,
    count(*) AS award_count
FROM ${silver_awards_build}
GROUP BY ALL
