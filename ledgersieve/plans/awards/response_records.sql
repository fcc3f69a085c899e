-- The award records in a table named responses.
SELECT
    record ->> 'Award ID' AS award_id,
    record ->> 'Recipient Name' AS recipient_name,
    record ->> 'Start Date' AS start_date,
    record ->> 'End Date' AS end_date,
    CASE WHEN json_type(record -> 'Award Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> 'Award Amount')::DOUBLE END AS award_amount,
    record ->> 'Awarding Agency' AS awarding_agency,
    record ->> 'Awarding Sub Agency' AS awarding_sub_agency,
    record ->> 'Award Type' AS award_type,
    record ->> 'Funding Agency' AS funding_agency,
    record ->> 'Funding Sub Agency' AS funding_sub_agency
FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS record FROM responses)
WHERE json_type(record) = 'OBJECT'
