-- One row per entry and rule that it meets.
SELECT DISTINCT je_id, rule, je_datetime, created_by, amount
FROM (
    SELECT
        *,
        unnest(['self_approved', 'weekend', 'after_hours', 'round_amount']) AS rule,
        unnest([is_self_approved, is_weekend, is_after_hours, is_round]) AS is_met
    FROM ${marked_entries})
WHERE is_met
