-- Each user's red flags.
WITH ledger AS (
    SELECT
        user_id, role,
        count(je_id) AS entry_count,
        count(*) FILTER (is_self_approved) AS self_approved_count,
        count(*) FILTER (is_weekend OR is_after_hours) AS off_hours_count,
        count(*) FILTER (is_round) AS round_count
    FROM dim_user LEFT JOIN ${marked_entries} ON created_by = user_id
    GROUP BY ALL
), digits AS (
    SELECT TRY_CAST(segment AS BIGINT) AS user_id, max(abs(deviation)) AS benford_max_deviation
    FROM ${benford_by_segment}
    WHERE segment_type = 'user' AND segment_count >= 100
    GROUP BY ALL
), purchasing AS (
    SELECT
        user_id,
        count(po_id) AS order_count,
        count(*) FILTER (po_amount >= 9500 AND po_amount < 10000) AS below_threshold_count,
        count(*) FILTER (approved_by = user_id) AS self_approved_order_count
    FROM dim_user LEFT JOIN ${silver_orders} ON requested_by = user_id
    GROUP BY ALL
)
SELECT * FROM ledger LEFT JOIN digits USING (user_id) JOIN purchasing USING (user_id)
