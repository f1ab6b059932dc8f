-- uses ledger_tables.sql
, s AS (SELECT CAST(coalesce(sum(value) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000'), 0)
            - coalesce(sum(value) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS supply FROM transfers),
p AS (SELECT CAST(coalesce(sum(voting_power), 0) AS DECIMAL(38,0)) AS voting_power_total,
             count(*) FILTER (WHERE voting_power > 0) AS delegates FROM current_power)
SELECT p.voting_power_total, s.supply,
       CASE WHEN s.supply = 0 THEN NULL ELSE CAST(p.voting_power_total AS DOUBLE) / CAST(s.supply AS DOUBLE) END AS share,
       p.delegates
FROM p, s
