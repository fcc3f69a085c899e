-- The records of each page's latest usable response.
WITH responses AS (
    SELECT * FROM ${usable_responses}
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, page_number ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM ${response_records}
