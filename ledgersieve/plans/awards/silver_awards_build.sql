-- The distinct awards with a positive amount and a name, with cleaned names and parsed dates.
WITH cleaned AS (
    SELECT
        award_id, recipient_name, start_date, end_date,
        TRY_CAST(award_amount::VARCHAR AS DECIMAL(18, 2)) AS award_amount,
        awarding_agency, awarding_sub_agency, award_type, funding_agency, funding_sub_agency,
        ${cleaned_recipient_name} AS recipient_name_clean,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN TRY_CAST(start_date AS DATE) END AS start_date_parsed,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN TRY_CAST(end_date AS DATE) END AS end_date_parsed
    FROM bronze_awards
)
SELECT DISTINCT * FROM cleaned WHERE award_amount > 0 AND recipient_name_clean <> ''
