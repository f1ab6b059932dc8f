-- uses ledger_tables.sql
SELECT * FROM current_delegations WHERE delegate = '0xa169492975cc5d53001cd76bb714516429dbf37c'
