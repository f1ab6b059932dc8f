-- uses ledger_tables.sql
, counts AS (SELECT delegate AS delegate_address, count(*) AS total_delegations,
                    count(*) FILTER (WHERE delegator_balance > 0) AS non_zero_delegations
             FROM current_delegations GROUP BY delegate)
SELECT p.delegate_address, p.voting_power, coalesce(c.total_delegations, 0) AS total_delegations,
       coalesce(c.non_zero_delegations, 0) AS non_zero_delegations,
       row_number() OVER (ORDER BY p.voting_power DESC, p.delegate_address) AS rank
FROM current_power p LEFT JOIN counts c USING (delegate_address)
