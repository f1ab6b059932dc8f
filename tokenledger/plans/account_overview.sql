-- uses ledger_tables.sql
, top AS (
    SELECT address, row_number() OVER (ORDER BY current_balance DESC, address) AS rank
    FROM current_balances WHERE current_balance > 0 QUALIFY rank <= 1000
), accounts AS (
    SELECT address FROM current_balances UNION SELECT delegator FROM current_delegations
    UNION SELECT delegate FROM current_delegations UNION SELECT delegate_address FROM current_power
)
SELECT a.address, coalesce(b.current_balance, 0)::DECIMAL(38,0) AS balance,
       coalesce((SELECT max(balance) FROM history h WHERE h.address = a.address), 0)::DECIMAL(38,0) AS peak_balance,
       t.rank AS holder_rank, d.delegate, coalesce(p.voting_power, 0)::DECIMAL(38,0) AS voting_power,
       coalesce((SELECT max(voting_power) FROM delegate_power v WHERE v.delegate_address = a.address), 0)::DECIMAL(38,0) AS peak_power,
       (SELECT count(*) FROM current_delegations x WHERE x.delegate = a.address) AS delegators
FROM accounts a LEFT JOIN current_balances b ON b.address = a.address LEFT JOIN top t ON t.address = a.address
LEFT JOIN current_delegations d ON d.delegator = a.address LEFT JOIN current_power p ON p.delegate_address = a.address
