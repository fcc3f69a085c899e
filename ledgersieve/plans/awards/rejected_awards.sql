-- The raw rows that cleaning removes, with the reason.
WITH copies AS (
    SELECT *, count(*) AS size
    FROM (
        SELECT * REPLACE (TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS award_amount)
        FROM bronze_awards)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN award_amount IS NULL THEN 'missing_amount'
        WHEN award_amount <= 0 THEN 'non_positive_amount'
        WHEN coalesce(${cleaned_recipient_name}, '') = '' THEN 'empty_name'
        WHEN size > 1 THEN 'repeated' END AS reason
    FROM copies
)
SELECT * EXCLUDE (size), size - (reason = 'repeated')::INTEGER AS removed_count
FROM judged
WHERE reason IS NOT NULL
