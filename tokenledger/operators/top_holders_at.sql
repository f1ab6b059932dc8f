-- uses ledger_tables.sql
, snap AS (SELECT address, CAST(sum(change) AS DECIMAL(38,0)) AS balance, max(block_number) AS last_block
           FROM changes WHERE block_number <= 17000000 GROUP BY address)
SELECT address, balance, last_block, row_number() OVER (ORDER BY balance DESC, address) AS rank
FROM snap WHERE balance > 0 ORDER BY balance DESC, address LIMIT 1000
