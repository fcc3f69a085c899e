-- One agency's prime awards whose newest action lies in the audit period.
SELECT * EXCLUDE (action_id, received_at, action_date, is_subaward), action_date
FROM ${newest_actions}
WHERE is_subaward IS NOT TRUE
    AND award_type IN ('A', 'B', 'C', 'D')
    AND awarding_agency = 'Department of Strategic Works'
    AND action_date BETWEEN DATE '2022-10-01' AND DATE '2024-09-30'
