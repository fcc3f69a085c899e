-- Each account and each user against Benford's law.
WITH eligible AS (SELECT * FROM ${marked_entries} WHERE amount >= 1), segmented AS (
    SELECT ['account', account] AS segment, leading_digit FROM eligible WHERE account IS NOT NULL
    UNION ALL
    SELECT ['user', created_by::VARCHAR], leading_digit FROM eligible WHERE created_by IS NOT NULL
)
SELECT
    segment[1] AS segment_type, segment[2] AS segment,
    leading_digit, segment_count, entry_count, actual_pct, deviation,
    segment_count >= 100 AND abs(deviation) > 3 AS is_flagged
FROM ${digit_fits}
