-- Every recipient's spend, share, rank and risk tier.
WITH spend AS (
    SELECT recipient_name_clean, sum(award_amount) AS part, count(*) AS award_count
    FROM ${silver_awards_build}
    GROUP BY ALL
)
SELECT
    recipient_name_clean,
    part::DECIMAL(28, 2) AS total_spend,
    award_count,
    ${rounded_percent} AS pct_of_total_spend,
    (row_number() OVER (ORDER BY part DESC, recipient_name_clean))::INTEGER AS rank,
    CASE
        WHEN pct_of_total_spend >= 5 THEN 'HIGH — single vendor >5% of total spend'
        WHEN pct_of_total_spend >= 2 THEN 'MEDIUM — single vendor >2% of total spend'
        ELSE 'LOW' END AS risk_flag
FROM (SELECT *, sum(part) OVER () AS whole FROM spend)
