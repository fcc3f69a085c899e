-- The first twenty raw names.
SELECT
    (row_number() OVER (ORDER BY recipient_name NULLS FIRST))::INTEGER AS position, recipient_name
FROM (SELECT DISTINCT recipient_name FROM bronze_awards)
QUALIFY position <= 20
