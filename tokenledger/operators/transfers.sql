-- uses ledger_tables.sql
SELECT * FROM transfers
