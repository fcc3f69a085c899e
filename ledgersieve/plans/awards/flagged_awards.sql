-- The rows of a table named awards that are within 30 days and 2% of the previous one.
SELECT * FROM ${award_history}
WHERE days_since_prev <= 30 AND abs(award_amount - prev_amount)::DECIMAL(28, 2) * 50 <= prev_amount
