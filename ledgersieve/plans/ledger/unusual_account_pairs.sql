-- The pairs of accounts that make up under 2% of either account's documents on its side.
WITH nets AS (
    SELECT
        document_id, account, sum(signed)::DECIMAL(28, 2) AS net,
        count(*) OVER (PARTITION BY account, sign(sum(signed))) AS uses
    FROM ${judged_lines}
    WHERE is_valid
    GROUP BY document_id, account
)
SELECT
    document_id, debit.account AS debit_account, credit.account AS credit_account,
    debit.net AS debit_amount, -credit.net AS credit_amount,
    count(*) OVER (PARTITION BY debit.account, credit.account) AS pair_count,
    debit.uses AS debit_count, credit.uses AS credit_count
FROM nets AS debit JOIN nets AS credit USING (document_id)
WHERE debit.net > 0 AND credit.net < 0
QUALIFY pair_count * 50 < least(debit_count, credit_count)
