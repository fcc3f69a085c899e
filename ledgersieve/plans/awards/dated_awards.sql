-- The dated awards, numbered in the order that decides which of two is the earlier.
SELECT
    *, row_number() OVER (ORDER BY start_date_parsed, award_id NULLS FIRST, award_amount) AS place
FROM ${silver_awards_build}
WHERE start_date_parsed IS NOT NULL
