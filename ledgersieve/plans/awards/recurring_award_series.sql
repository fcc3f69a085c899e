-- Each recipient's amounts that recur on three or more days.
WITH awards AS ${silver_awards_build}, days AS (
    SELECT
        *,
        start_date_parsed - lag(start_date_parsed) OVER (
            PARTITION BY recipient_name_clean, award_amount ORDER BY start_date_parsed) AS gap
    FROM (
        SELECT recipient_name_clean, award_amount, start_date_parsed, count(*) AS size
        FROM awards
        WHERE start_date_parsed IS NOT NULL
        GROUP BY ALL)
), flagged AS (
    SELECT recipient_name_clean, award_amount, count(*) AS flags FROM ${flagged_awards} GROUP BY ALL
)
SELECT
    recipient_name_clean,
    award_amount,
    sum(size)::BIGINT AS award_count,
    count(*) AS date_count,
    min(start_date_parsed) AS first_date,
    max(start_date_parsed) AS last_date,
    min(gap)::INTEGER AS min_gap_days,
    max(gap)::INTEGER AS max_gap_days,
    max(gap) - min(gap) <= 3 AND sum(size) = count(*) AS is_regular,
    coalesce(max(flags), 0) AS flagged_count
FROM days LEFT JOIN flagged USING (recipient_name_clean, award_amount)
GROUP BY recipient_name_clean, award_amount
HAVING count(*) >= 3
