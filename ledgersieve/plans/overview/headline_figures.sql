-- The ten headline figures in the order in which they are shown.
WITH figures(position, metric, value) AS (
    SELECT 1, 'awards_analyzed', count(*) FROM ${silver_awards_build}
    UNION ALL SELECT 2, 'total_spend', sum(award_amount) FROM ${silver_awards_build}
    UNION ALL
    SELECT 3, 'top_vendor_share_pct', top_share_pct::DECIMAL(5, 2) FROM ${top_vendor_concentration}
    UNION ALL
    SELECT 4, 'largest_vendor_share_pct', max(pct_of_total_spend)::DECIMAL(5, 2) FROM ${top_vendors}
    UNION ALL SELECT 5, 'duplicate_awards', count(*) FROM ${duplicate_awards_audit}
    UNION ALL SELECT 6, 'year_end_spike_ratio', spike_ratio::DECIMAL(5, 2) FROM ${year_end_spike}
    UNION ALL SELECT 7, 'entries_analyzed', count(*) FROM ${silver_entries} WHERE amount >= 1
    UNION ALL SELECT 8, 'benford_flagged_digits', count(*)
    FROM ${benford_deviation} WHERE is_flagged
    UNION ALL SELECT 9, 'sod_conflicts', count(*) FROM ${sod_conflicts_audit}
    UNION ALL SELECT 10, 'match_exceptions', count(*) FROM ${three_way_match_audit}
)
SELECT position, metric, value::DECIMAL(28, 2) AS value FROM figures
