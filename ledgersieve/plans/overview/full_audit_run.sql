-- The size and control total of all thirteen tables.
SELECT table_name, row_count, control_total::DECIMAL(28, 2) AS control_total
FROM (
    SELECT table_name, row_count, control_total FROM ${silver_erp_build}
    UNION ALL SELECT 'silver_awards', count(*), sum(award_amount) FROM ${silver_awards_build}
    UNION ALL
    SELECT 'gold_vendor_concentration', count(*), sum(total_spend)
    FROM ${vendor_concentration_audit}
    UNION ALL
    SELECT 'gold_duplicate_awards', count(*), sum(award_amount) FROM ${duplicate_awards_audit}
    UNION ALL SELECT 'gold_timing_risk', count(*), sum(award_amount) FROM ${year_end_timing_audit}
    UNION ALL SELECT 'gold_benford_analysis', count(*), NULL FROM ${benford_audit}
    UNION ALL SELECT 'gold_sod_conflicts', count(*), sum(amount) FROM ${sod_conflicts_audit}
    UNION ALL
    SELECT 'gold_3way_match_exceptions', count(*), sum(variance_amount)
    FROM ${three_way_match_audit})
