-- The raw awards after all their modifications.
WITH newest AS ${newest_actions}
SELECT
    * EXCLUDE (action_id, received_at, action_date, is_subaward),
    action_id,
    CASE WHEN award_id IN (SELECT award_id FROM bronze_awards) THEN 'updated' ELSE 'inserted' END
        AS change_type
FROM newest
UNION ALL
SELECT * REPLACE (TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS award_amount), NULL, 'kept'
FROM bronze_awards ANTI JOIN newest USING (award_id)
