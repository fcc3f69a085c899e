-- The findings of each award test.
SELECT 'vendor_concentration' AS category, count(*) AS flagged_count
FROM ${vendor_concentration_audit}
WHERE risk_flag <> 'LOW'
UNION ALL SELECT 'duplicate_awards', count(*) FROM ${duplicate_awards_audit}
UNION ALL SELECT 'year_end_timing', count(*) FROM ${year_end_timing_audit}
