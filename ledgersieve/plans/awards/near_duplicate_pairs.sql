-- All matching pairs of one recipient's awards.
WITH dated AS MATERIALIZED ${dated_awards}
SELECT
    a.recipient_name_clean,
    a.award_id AS earlier_award_id,
    a.start_date_parsed AS earlier_date,
    a.award_amount AS earlier_amount,
    b.award_id AS later_award_id,
    b.start_date_parsed AS later_date,
    b.award_amount AS later_amount,
    (b.start_date_parsed - a.start_date_parsed)::INTEGER AS days_apart,
    abs(b.award_amount - a.award_amount)::DOUBLE / a.award_amount::DOUBLE * 100 AS pct_amount_diff
FROM ${matching_award_pairs}
