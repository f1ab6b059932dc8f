-- uses ledger_tables.sql
SELECT address, block_number, CAST(balance AS VARCHAR) AS balance,
       row_number() OVER (ORDER BY address, block_number) AS unique_id
FROM history
