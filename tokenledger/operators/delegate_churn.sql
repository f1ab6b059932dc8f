-- uses ledger_tables.sql
, moved AS (SELECT d.delegate, d.prior_delegate, c.day FROM delegation_changes d JOIN clock c USING (block_number)
            WHERE d.delegate <> d.prior_delegate),
sides AS (SELECT delegate AS delegate_address, day, 1 AS g, 0 AS l FROM moved
          UNION ALL SELECT prior_delegate, day, 0, 1 FROM moved)
SELECT delegate_address, day, CAST(sum(g) AS BIGINT) AS gained, CAST(sum(l) AS BIGINT) AS lost,
       CAST(sum(g) - sum(l) AS BIGINT) AS net
FROM sides GROUP BY delegate_address, day
