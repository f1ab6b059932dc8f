-- uses ledger_tables.sql
, claims AS (
    SELECT *, to_address AS claimant,
           row_number() OVER (PARTITION BY to_address ORDER BY block_number, log_index, transaction_hash) AS nth
    FROM transfers
    WHERE from_address = '0x952b9bd08ce686d38aed452c8b80786bd92f749d' AND to_address <> from_address
), first_claims AS (
    SELECT * FROM claims WHERE nth = 1
)
SELECT f.claimant,
       CAST((SELECT sum(value) FROM claims c WHERE c.claimant = f.claimant) AS DECIMAL(38,0)) AS claimed,
       f.block_number AS claim_block, b.current_balance AS balance,
       (SELECT min(t.block_number) FROM transfers t
        WHERE t.from_address = f.claimant AND t.to_address <> f.claimant AND t.value > 0
          AND (t.block_number > f.block_number
               OR t.block_number = f.block_number AND t.log_index > f.log_index)) AS first_sent_block,
       (SELECT arg_max(d.delegate, d.log_index) FROM delegation_changes d
        WHERE d.delegator = f.claimant AND d.transaction_hash = f.transaction_hash) AS claim_delegate,
       n.delegate
FROM first_claims f
JOIN current_balances b ON b.address = f.claimant
LEFT JOIN current_delegations n ON n.delegator = f.claimant
