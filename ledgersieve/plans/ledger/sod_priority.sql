-- The self-approved entries, marked if a senior role made them.
SELECT
    je_id, created_by, amount, user_name, role, department,
    coalesce(role IN ('Controller', 'Approver'), false) AS is_priority
FROM ${sod_conflicts_audit} LEFT JOIN dim_user ON created_by = user_id
