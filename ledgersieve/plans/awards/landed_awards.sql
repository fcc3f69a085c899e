-- The silver awards in a table named responses.
WITH bronze_awards AS ${response_records}
SELECT * FROM ${silver_awards_build}
