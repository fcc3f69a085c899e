-- The digit furthest from Benford's law per account and month.
WITH segmented AS (
    SELECT
        {'month_start': date_trunc('month', je_datetime)::DATE, 'account': account} AS segment,
        leading_digit
    FROM ${marked_entries}
    WHERE amount >= 1 AND je_datetime IS NOT NULL AND account IS NOT NULL
)
SELECT
    segment.month_start, segment.account,
    segment_count AS entry_count,
    leading_digit AS worst_digit,
    deviation AS worst_deviation,
    segment_count >= 100 AND abs(deviation) > 3 AS is_flagged
FROM ${digit_fits}
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY abs(deviation) DESC, leading_digit) = 1
