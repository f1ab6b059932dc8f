-- uses ledger_tables.sql
SELECT address, CAST(sum(change) AS DECIMAL(38,0)) AS balance, max(block_number) AS last_block
FROM changes WHERE block_number <= 17000000 GROUP BY address
