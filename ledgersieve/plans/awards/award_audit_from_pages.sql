-- The three award tests per recipient, on the records of the landed pages.
WITH bronze_awards AS ${award_pages_ingest}, repeats AS (
    SELECT recipient_name_clean, count(*) AS repeats FROM ${duplicate_awards_audit} GROUP BY ALL
), year_ends AS (
    SELECT recipient_name_clean, count(*) AS year_ends FROM ${year_end_timing_audit} GROUP BY ALL
)
SELECT
    * EXCLUDE (repeats, year_ends),
    coalesce(repeats.repeats, 0) AS duplicate_count,
    coalesce(year_ends.year_ends, 0) AS year_end_count
FROM ${vendor_concentration_audit}
LEFT JOIN repeats USING (recipient_name_clean)
LEFT JOIN year_ends USING (recipient_name_clean)
