-- Entries of a month's last five days, paired in order with opposite ones of the next five.
WITH nets AS (
    SELECT document_id, account, sum(signed) AS net, min(posted_at) AS first_line
    FROM ${judged_lines}
    WHERE is_valid
    GROUP BY ALL
), entries AS (
    SELECT
        document_id, min(first_line) AS posted_at, sum(greatest(net, 0))::DECIMAL(28, 2) AS amount,
        list((account, net) ORDER BY account) FILTER (net <> 0) AS effect,
        list((account, -net) ORDER BY account) FILTER (net <> 0) AS opposite
    FROM nets
    GROUP BY document_id
    HAVING bool_or(net <> 0)
), closing AS (
    SELECT
        *, last_day(posted_at) AS month_end,
        row_number() OVER (PARTITION BY month_end, effect ORDER BY posted_at, document_id) AS turn
    FROM entries
    WHERE day(posted_at) > day(last_day(posted_at)) - 5
), opening AS (
    SELECT
        document_id AS reversal_document_id, posted_at AS reversal_posted_at, opposite AS effect,
        date_trunc('month', posted_at)::DATE - 1 AS month_end,
        row_number() OVER (PARTITION BY month_end, opposite ORDER BY posted_at, document_id) AS turn
    FROM entries
    WHERE day(posted_at) <= 5
)
SELECT document_id, posted_at, reversal_document_id, reversal_posted_at, month_end, amount
FROM closing JOIN opening USING (month_end, effect, turn)
