-- Every pair of rows of a table named dated within 30 days and 2%, as the structs a and b.
SELECT a, b
FROM dated a JOIN dated b USING (recipient_name_clean)
WHERE a.place < b.place
    AND b.start_date_parsed - a.start_date_parsed <= 30
    AND abs(b.award_amount - a.award_amount)::DECIMAL(28, 2) * 50 <= a.award_amount
