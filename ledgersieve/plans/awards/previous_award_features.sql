-- Every award's distance to the previous one.
WITH awards AS ${silver_awards_build}
SELECT
    recipient_name_clean, award_id, award_amount, start_date_parsed,
    prev_amount, prev_date, days_since_prev, pct_amount_diff
FROM ${award_history}
