-- Each award of the audit population with the findings of the three award tests.
WITH bronze_awards AS ${scope_award_population}
SELECT
    award_id, recipient_name_clean, award_amount, start_date_parsed,
    total_spend, pct_of_total_spend, rank, risk_flag,
    award_id IN (SELECT award_id FROM ${duplicate_awards_audit}) AS is_duplicate,
    award_id IN (SELECT award_id FROM ${year_end_timing_audit}) AS is_year_end,
    coalesce(start_date_parsed < DATE '2022-10-01', false) AS started_before_period
FROM ${silver_awards_build}
JOIN ${vendor_concentration_audit} USING (recipient_name_clean)
