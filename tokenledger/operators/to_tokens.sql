-- uses ledger_tables.sql
SELECT address, current_balance,
       (CASE WHEN current_balance < 0 THEN '-' ELSE '' END)
       || CAST(CAST(abs(current_balance) AS HUGEINT) // 1000000000000000000 AS VARCHAR) || '.'
       || lpad(CAST(CAST(abs(current_balance) AS HUGEINT) % 1000000000000000000 AS VARCHAR), 18, '0') AS tokens
FROM current_balances
