-- Each award's versions: the newest action of each day.
WITH days AS (
    SELECT * REPLACE (TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS award_amount)
    FROM award_actions
    WHERE award_id IS NOT NULL AND action_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY award_id, action_date ORDER BY received_at DESC, action_id DESC)
)
SELECT
    award_id, action_date AS valid_from, lead(action_date) OVER history AS valid_to,
    (row_number() OVER history)::INTEGER AS version,
    action_id, recipient_name, end_date, award_amount,
    (award_amount::DECIMAL(28, 2) - coalesce(lag(award_amount IGNORE NULLS) OVER history, 0))
        ::DECIMAL(19, 2) AS amount_change
FROM days
WINDOW history AS (PARTITION BY award_id ORDER BY action_date)
