-- Each award's newest state and its number of actions.
SELECT
    * EXCLUDE (action_id, received_at, action_date, is_subaward, action_count),
    action_id, action_date, action_count
FROM ${newest_actions}
JOIN (SELECT award_id, count(DISTINCT action_id) AS action_count FROM award_actions GROUP BY ALL)
    USING (award_id)
