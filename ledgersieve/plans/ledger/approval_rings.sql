-- The users who can reach each other along habitual approvals.
WITH RECURSIVE arrows AS (
    SELECT created_by AS src, approved_by AS dst, count(DISTINCT je_id) AS entries
    FROM fact_journal_entry
    WHERE created_by <> approved_by
    GROUP BY ALL
    HAVING entries >= 3
), paths(origin, target) AS (
    SELECT src, dst FROM arrows
    UNION
    SELECT origin, dst FROM paths JOIN arrows ON target = src
), members AS (
    SELECT there.origin AS user_id, min(there.target) AS ring_id, count(*) AS ring_size
    FROM paths there JOIN paths back ON there.origin = back.target AND there.target = back.origin
    GROUP BY ALL
), traffic AS (
    SELECT a.ring_id, sum(entries)::BIGINT AS ring_entry_count
    FROM arrows JOIN members a ON src = a.user_id JOIN members b ON dst = b.user_id
    WHERE a.ring_id = b.ring_id
    GROUP BY ALL
)
SELECT user_id, ring_id, ring_size, ring_entry_count FROM members JOIN traffic USING (ring_id)
