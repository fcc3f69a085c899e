-- The first two digits against Benford's law.
WITH counts AS (
    SELECT digits::INTEGER AS leading_digits, count(amount) AS entry_count
    FROM range(10, 100) spine(digits)
    LEFT JOIN ${silver_entries} ON amount >= 10 AND left(amount::VARCHAR, 2) = digits::VARCHAR
    GROUP BY ALL
)
SELECT
    leading_digits, entry_count,
    total * share AS expected_count,
    (entry_count - expected_count) / nullif(sqrt(expected_count * (1 - share)), 0) AS z_score,
    coalesce(z_score > 3.5, false) AND entry_count / share > 1.25 * avg(entry_count / share) OVER (
        ORDER BY leading_digits ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW
    ) AS is_flagged
FROM (
    SELECT *, sum(entry_count) OVER () AS total, log10(1 + 1 / leading_digits) AS share
    FROM counts)
