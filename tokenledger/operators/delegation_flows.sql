-- uses ledger_tables.sql
SELECT prior_delegate, delegate, count(*) AS changes, count(DISTINCT delegator) AS delegators
FROM delegation_changes GROUP BY prior_delegate, delegate
