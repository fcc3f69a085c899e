-- The flagged entries, most urgent first.
WITH flagged AS (
    SELECT DISTINCT
        je_id, created_by, amount, is_self_approved,
        is_weekend OR is_after_hours AS is_off_hours,
        is_round,
        is_self_approved::INTEGER + is_off_hours::INTEGER + is_round::INTEGER AS flag_count
    FROM ${marked_entries}
)
SELECT
    *, row_number() OVER (ORDER BY flag_count DESC, amount DESC NULLS LAST, je_id) AS queue_position
FROM flagged
WHERE flag_count > 0
