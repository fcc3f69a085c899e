-- Each raw spelling and the number of spellings that share its cleaned name.
SELECT *, count(*) OVER (PARTITION BY recipient_name_clean) AS variant_count
FROM (
    SELECT recipient_name, ${cleaned_recipient_name} AS recipient_name_clean, count(*) AS row_count
    FROM bronze_awards
    WHERE recipient_name IS NOT NULL
    GROUP BY ALL)
