-- The ten people with the most self-approved entries.
SELECT
    (row_number() OVER (
        ORDER BY count(*) DESC, user_name NULLS FIRST, role NULLS FIRST, department NULLS FIRST
    ))::INTEGER AS position,
    user_name, role, department,
    count(*) AS conflict_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount_at_risk
FROM ${sod_conflicts_audit} JOIN dim_user ON created_by = user_id
GROUP BY user_name, role, department
QUALIFY position <= 10
