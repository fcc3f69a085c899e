-- Each row of a table named awards beside the same recipient's previous award.
SELECT
    *,
    (start_date_parsed - prev_date)::INTEGER AS days_since_prev,
    abs(award_amount - prev_amount)::DOUBLE / prev_amount::DOUBLE * 100 AS pct_amount_diff
FROM (
    SELECT
        *,
        lag(award_amount) OVER history AS prev_amount,
        lag(start_date_parsed) OVER history AS prev_date
    FROM awards
    WINDOW history AS (
        PARTITION BY recipient_name_clean
        ORDER BY
            start_date_parsed NULLS FIRST, award_id NULLS FIRST, award_amount, recipient_name,
            start_date NULLS FIRST, end_date NULLS FIRST, awarding_agency NULLS FIRST,
            awarding_sub_agency NULLS FIRST, award_type NULLS FIRST, funding_agency NULLS FIRST,
            funding_sub_agency NULLS FIRST))
