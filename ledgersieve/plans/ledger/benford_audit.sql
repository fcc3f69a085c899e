-- The leading digits that occur.
SELECT leading_digit, entry_count AS count, actual_pct
FROM ${benford_deviation} WHERE entry_count > 0
