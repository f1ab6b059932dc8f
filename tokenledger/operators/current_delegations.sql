-- uses ledger_tables.sql
SELECT * FROM current_delegations
