-- The sets of awards that chains of matching pairs connect.
WITH RECURSIVE dated AS MATERIALIZED ${dated_awards}, links AS (
    SELECT unnest([a.place, b.place]) AS one, unnest([b.place, a.place]) AS other
    FROM ${matching_award_pairs}
), reached(place, origin) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, origin FROM reached JOIN links ON place = one WHERE origin < other
)
SELECT
    recipient_name_clean,
    min(start_date_parsed) AS first_date,
    first(award_amount ORDER BY start_date_parsed, award_amount) AS first_amount,
    max(start_date_parsed) AS last_date,
    count(*) AS award_count,
    sum(award_amount)::DECIMAL(28, 2) AS total_amount,
    min(award_amount) AS min_amount,
    max(award_amount) AS max_amount
FROM dated JOIN (SELECT place, min(origin) AS origin FROM reached GROUP BY ALL) USING (place)
GROUP BY recipient_name_clean, origin
