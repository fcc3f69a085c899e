-- The whole journal against Benford's law. The extra row keeps the segment of an empty journal.
WITH segmented AS (
    SELECT 'all' AS segment, leading_digit FROM ${marked_entries} UNION ALL SELECT 'all', NULL
)
SELECT * EXCLUDE (segment, segment_count), coalesce(abs(deviation) > 3, false) AS is_flagged
FROM ${digit_fits}
