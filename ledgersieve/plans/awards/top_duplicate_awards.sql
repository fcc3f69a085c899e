-- The fifteen largest near duplicates.
SELECT
    (row_number() OVER (
        ORDER BY award_amount DESC, recipient_name_clean, award_id NULLS FIRST, start_date_parsed,
            prev_amount, prev_date))::INTEGER AS position,
    recipient_name_clean, award_id, award_amount, start_date_parsed,
    prev_amount, prev_date, days_since_prev,
    (SELECT ${rounded_percent}
        FROM (SELECT abs(award_amount - prev_amount) AS part, prev_amount AS whole))
        AS pct_amount_diff
FROM ${duplicate_awards_audit}
QUALIFY position <= 15
