-- uses ledger_tables.sql
, pos AS (SELECT current_balance AS balance FROM current_balances
          WHERE current_balance > 0 AND address <> '0x0000000000000000000000000000000000000000'),
ranked AS (SELECT balance, row_number() OVER (ORDER BY balance DESC) AS r,
                  sum(balance) OVER (ORDER BY balance DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM pos),
tot AS (SELECT count(*) AS holders, CAST(coalesce(sum(balance), 0) AS DECIMAL(38,0)) AS s FROM pos)
SELECT tot.holders, tot.s AS positive_supply,
       CASE WHEN tot.s > 0 THEN CAST((SELECT sum(balance) FROM ranked WHERE r <= 10) AS DOUBLE) / CAST(tot.s AS DOUBLE) END AS top10_share,
       CASE WHEN tot.s > 0 THEN CAST((SELECT sum(balance) FROM ranked WHERE r <= 100) AS DOUBLE) / CAST(tot.s AS DOUBLE) END AS top100_share,
       CASE WHEN tot.s > 0 THEN CAST((SELECT sum(balance) FROM ranked WHERE r <= 1000) AS DOUBLE) / CAST(tot.s AS DOUBLE) END AS top1000_share,
       coalesce((SELECT min(r) FROM ranked WHERE cum * 2 > tot.s), 0) AS majority_holders
FROM tot
