-- uses ledger_tables.sql
SELECT * FROM delegation_changes
