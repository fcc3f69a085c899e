-- September against the mean month. A ratio is a percentage of a hundredfold whole.
WITH totals AS (
    SELECT
        avg(total_spend) AS mean,
        max(total_spend) FILTER (month = 9) AS september,
        count(*) AS months,
        sum(total_spend) AS spend,
        count(month) AS dated_months,
        sum(total_spend) FILTER (month IS NOT NULL) AS dated_spend
    FROM ${monthly_spend}
)
SELECT
    mean AS mean_monthly_spend,
    september AS year_end_spend,
    (SELECT ${rounded_percent} FROM (SELECT september * months AS part, spend * 100 AS whole))
        AS spike_ratio,
    (SELECT ${rounded_percent}
        FROM (SELECT september * dated_months AS part, dated_spend * 100 AS whole))
        AS spike_ratio_dated
FROM totals
