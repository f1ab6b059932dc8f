-- uses ledger_tables.sql
SELECT h.address, c.day, h.balance, h.block_number
FROM history h JOIN clock c USING (block_number)
QUALIFY row_number() OVER (PARTITION BY h.address, c.day ORDER BY h.block_number DESC) = 1
