-- The share of self-approved entries.
SELECT whole AS total_count, part AS conflict_count, ${rounded_percent} AS conflict_pct
FROM (
    SELECT count(*) AS whole, count(*) FILTER (created_by = approved_by) AS part
    FROM fact_journal_entry)
