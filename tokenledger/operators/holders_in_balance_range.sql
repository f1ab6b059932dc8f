-- uses ledger_tables.sql
SELECT * FROM current_balances WHERE current_balance BETWEEN 1000000000000000000000 AND 10000000000000000000000
