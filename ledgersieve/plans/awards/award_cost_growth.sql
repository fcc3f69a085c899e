-- The awards whose newest amount is at least half as much again as their first positive one.
WITH histories AS (
    SELECT
        award_id,
        list((recipient_name, amount) ORDER BY action_date NULLS FIRST, received_at, action_id)
            AS steps,
        first(amount ORDER BY action_date NULLS FIRST, received_at, action_id) FILTER (amount > 0)
            AS whole
    FROM (SELECT *, TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS amount FROM award_actions)
    WHERE award_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    award_id, steps[-1][1] AS recipient_name, whole AS first_amount, steps[-1][2] AS current_amount,
    ${rounded_percent} AS growth_pct
FROM (SELECT *, steps[-1][2] - whole AS part FROM histories)
WHERE part::DECIMAL(28, 2) * 2 >= whole
