-- uses ledger_tables.sql
SELECT address, block_number, balance FROM history
