-- Rows and names before and after cleaning.
WITH awards AS ${silver_awards_build}
SELECT
    (SELECT count(*) FROM bronze_awards) AS bronze_rows,
    (SELECT count(*) FROM awards) AS silver_rows,
    (SELECT count(*) FROM (SELECT DISTINCT recipient_name FROM bronze_awards)) AS raw_names,
    (SELECT count(DISTINCT recipient_name_clean) FROM awards) AS clean_names
