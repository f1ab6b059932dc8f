-- uses ledger_tables.sql
, cut AS (SELECT max(block_number) AS b FROM clock WHERE block_timestamp <= 1672531200)
SELECT c.address, CAST(sum(c.change) AS DECIMAL(38,0)) AS balance, max(c.block_number) AS last_block,
       (SELECT b FROM cut) AS as_of_block
FROM changes c WHERE c.block_number <= (SELECT b FROM cut) GROUP BY c.address
