-- uses ledger_tables.sql
SELECT * FROM deltas
