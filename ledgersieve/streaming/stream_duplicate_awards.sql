-- The findings once every award has arrived.
SELECT
    recipient_name_clean, award_id, award_amount, start_date_parsed,
    prev_amount, prev_date, days_since_prev, pct_amount_diff
FROM ${duplicate_awards_audit}
