-- The awards that start in September.
SELECT *, 9 AS award_month, day(start_date_parsed)::INTEGER AS award_day, true AS is_fy_end_period
FROM ${silver_awards_build}
WHERE month(start_date_parsed) = 9
