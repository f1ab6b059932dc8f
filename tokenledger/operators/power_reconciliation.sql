-- uses ledger_tables.sql
, delegated AS (SELECT delegate AS delegate_address, CAST(sum(delegator_balance) AS DECIMAL(38,0)) AS delegated_balance
                FROM current_delegations GROUP BY delegate),
addrs AS (SELECT delegate_address FROM current_power UNION SELECT delegate_address FROM delegated
          WHERE delegate_address <> '0x0000000000000000000000000000000000000000')
SELECT a.delegate_address, CAST(coalesce(p.voting_power, 0) AS DECIMAL(38,0)) AS voting_power,
       CAST(coalesce(d.delegated_balance, 0) AS DECIMAL(38,0)) AS delegated_balance,
       CAST(coalesce(p.voting_power, 0) - coalesce(d.delegated_balance, 0) AS DECIMAL(38,0)) AS difference
FROM addrs a LEFT JOIN current_power p USING (delegate_address) LEFT JOIN delegated d USING (delegate_address)
