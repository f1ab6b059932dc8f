-- uses ledger_tables.sql
SELECT 'token_balances' AS view, count(*) AS row_count FROM history
UNION ALL SELECT 'current_token_balances', count(*) FROM current_balances
UNION ALL SELECT 'top_1000_holders', least(count(*), 1000) FROM current_balances WHERE current_balance > 0
UNION ALL SELECT 'delegate_power', count(*) FROM delegate_power
UNION ALL SELECT 'current_delegate_power', count(*) FROM current_power
UNION ALL SELECT 'current_delegations', count(*) FROM current_delegations
