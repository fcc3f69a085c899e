-- For each segment in a table named segmented, nine rows that compare it with Benford's law.
WITH expected AS (
    SELECT
        segment, whole,
        unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS leading_digit,
        unnest([30.1, 17.6, 12.5, 9.7, 7.9, 6.7, 5.8, 5.1, 4.6]) AS expected_pct
    FROM (SELECT segment, count(leading_digit) AS whole FROM segmented GROUP BY ALL)
), counted AS (
    SELECT expected.*, coalesce(size, 0) AS part
    FROM expected
    LEFT JOIN (SELECT segment, leading_digit, count(*) AS size FROM segmented GROUP BY ALL)
        USING (segment, leading_digit)
)
SELECT
    segment, leading_digit, whole AS segment_count, part AS entry_count,
    ${rounded_percent} AS actual_pct,
    expected_pct::DOUBLE AS expected_pct,
    (actual_pct::DECIMAL(5, 2) - counted.expected_pct)::DOUBLE AS deviation
FROM counted
