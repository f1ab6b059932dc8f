-- uses ledger_tables.sql
, tb AS (SELECT address, block_number, balance, row_number() OVER (ORDER BY address, block_number) AS unique_id FROM history)
SELECT * FROM tb WHERE block_number BETWEEN 16000000 AND 16100000
