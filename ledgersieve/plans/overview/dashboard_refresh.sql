-- The items of the five dashboard tables.
WITH items(widget, position, label, value) AS (
    SELECT 'summary', position, metric, value FROM ${headline_figures}
    UNION ALL
    SELECT
        'findings',
        list_position(['vendor_concentration', 'duplicate_awards', 'year_end_timing'], category),
        category, flagged_count
    FROM ${findings_by_category}
    UNION ALL
    SELECT 'top_vendors', rank, recipient_name_clean, total_spend
    FROM ${top_vendors} WHERE rank <= 10
    UNION ALL
    SELECT
        'monthly_spend', row_number() OVER (ORDER BY month NULLS LAST),
        coalesce(month::VARCHAR, 'unknown'), total_spend
    FROM ${monthly_spend}
    UNION ALL
    SELECT 'duplicates', position, recipient_name_clean, award_amount FROM ${top_duplicate_awards}
)
SELECT widget, position::INTEGER AS position, label, value::DECIMAL(28, 2) AS value FROM items
