-- The silver awards after two loads of pages, with the load that first brought each.
WITH usable AS ${usable_responses}, loads AS (
    SELECT *, 0 AS load FROM ${silver_awards_build}
    UNION ALL (
        WITH responses AS (SELECT * FROM usable WHERE fetched_at < TIMESTAMP '2025-01-01')
        SELECT *, 1 FROM ${landed_awards})
    UNION ALL (
        WITH responses AS (SELECT * FROM usable WHERE fetched_at >= TIMESTAMP '2025-01-01')
        SELECT *, 2 FROM ${landed_awards})
)
SELECT * EXCLUDE (load), min(load) AS load_batch FROM loads GROUP BY ALL
