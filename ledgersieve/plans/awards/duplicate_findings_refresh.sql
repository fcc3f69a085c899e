-- The findings that differ once the awards in the pages are added.
WITH before AS ${duplicate_awards_audit}, after AS (
    WITH awards AS (SELECT * EXCLUDE (load_batch) FROM ${silver_awards_merge})
    SELECT * FROM ${flagged_awards}
), compared AS (
    SELECT
        * EXCLUDE (prev_amount, prev_date, days_since_prev, pct_amount_diff, is_new),
        max(prev_amount) FILTER (NOT is_new) AS old_prev_amount,
        max(prev_date) FILTER (NOT is_new) AS old_prev_date,
        max(prev_amount) FILTER (is_new) AS new_prev_amount,
        max(prev_date) FILTER (is_new) AS new_prev_date
    FROM (SELECT *, false AS is_new FROM before UNION ALL SELECT *, true FROM after)
    GROUP BY ALL
)
SELECT
    CASE WHEN old_prev_date IS NULL THEN 'added' WHEN new_prev_date IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS change_type,
    recipient_name_clean, award_id, award_amount, start_date_parsed,
    old_prev_amount, old_prev_date, new_prev_amount, new_prev_date
FROM compared
WHERE old_prev_amount IS DISTINCT FROM new_prev_amount
    OR old_prev_date IS DISTINCT FROM new_prev_date
