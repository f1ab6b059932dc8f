-- uses ledger_tables.sql
SELECT delegate AS delegate_address, count(*) AS total_delegations,
       count(*) FILTER (WHERE delegator_balance > 0) AS non_zero_delegations
FROM current_delegations GROUP BY delegate
