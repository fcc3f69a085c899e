-- Each page's responses and records, and whether its pull is complete.
WITH latest AS (
    SELECT * FROM ${usable_responses}
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, page_number ORDER BY fetched_at DESC, response_id DESC) = 1
), records AS (
    SELECT response_id, count(*) AS records
    FROM (SELECT response_id, unnest(json_extract(body, '$.results[*]')) AS record FROM latest)
    WHERE json_type(record) = 'OBJECT'
    GROUP BY ALL
), listed AS (
    SELECT
        pull_id, page_number, response_count,
        body IS NOT NULL AS is_loaded,
        coalesce(records, 0) AS record_count,
        coalesce(json_extract(body, '$.page_metadata.hasNext')::VARCHAR = 'true', false)
            AS has_next,
        max(page_number) OVER (PARTITION BY pull_id) AS highest
    FROM (SELECT pull_id, page_number, count(*) AS response_count FROM award_pages GROUP BY ALL)
    LEFT JOIN latest USING (pull_id, page_number)
    LEFT JOIN records USING (response_id)
), marked AS (
    SELECT *, page_number = highest AND (NOT is_loaded OR has_next) AS is_truncated FROM listed
)
SELECT
    pull_id, page_number, response_count, is_loaded, record_count, has_next,
    (sum(record_count) OVER (PARTITION BY pull_id ORDER BY page_number))::BIGINT AS running_total,
    is_truncated,
    count(*) FILTER (is_loaded AND page_number >= 1) OVER pull = greatest(highest, 0)
        AND NOT bool_or(is_truncated) OVER pull AS pull_complete
FROM marked
WINDOW pull AS (PARTITION BY pull_id)
