-- uses ledger_tables.sql
SELECT b.address, b.current_balance AS balance, d.delegator IS NULL AS never_delegated
FROM current_balances b LEFT JOIN current_delegations d ON d.delegator = b.address
WHERE b.current_balance > 0 AND b.address <> '0x0000000000000000000000000000000000000000'
  AND (d.delegator IS NULL OR d.delegate = '0x0000000000000000000000000000000000000000')
