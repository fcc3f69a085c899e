-- The journal with each entry's red flags and leading digit.
SELECT
    *,
    coalesce(created_by = approved_by, false) AS is_self_approved,
    coalesce(isodow(je_datetime) >= 6, false) AS is_weekend,
    coalesce(hour(je_datetime) NOT BETWEEN 6 AND 21, false) AS is_after_hours,
    coalesce(amount > 0 AND amount % 1000 = 0, false) AS is_round,
    CASE WHEN amount >= 1 THEN left(amount::VARCHAR, 1)::INTEGER END AS leading_digit
FROM ${silver_entries}
