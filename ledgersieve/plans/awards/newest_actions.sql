-- Each award's newest action, with its amount in cents.
SELECT * REPLACE (TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS award_amount)
FROM award_actions
WHERE award_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY award_id
    ORDER BY action_date DESC NULLS LAST, received_at DESC, action_id DESC) = 1
