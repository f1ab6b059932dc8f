-- uses ledger_tables.sql
, b AS (SELECT address,
              CAST(coalesce(sum(change) FILTER (WHERE block_number <= 16000000), 0) AS DECIMAL(38,0)) AS balance_before,
              CAST(coalesce(sum(change) FILTER (WHERE block_number <= 17000000), 0) AS DECIMAL(38,0)) AS balance_after
       FROM changes GROUP BY address
       HAVING count(*) FILTER (WHERE block_number > 16000000 AND block_number <= 17000000) > 0)
SELECT address, balance_before, balance_after, CAST(balance_after - balance_before AS DECIMAL(38,0)) AS change FROM b
