-- uses ledger_tables.sql
, days AS (SELECT c.day, max(t.block_number) AS last_block
           FROM (SELECT DISTINCT block_number FROM transfers) t JOIN clock c USING (block_number) GROUP BY c.day)
SELECT d.day, d.last_block,
       (SELECT count(*) FROM (SELECT address, sum(block_change) AS bal FROM deltas
                              WHERE block_number <= d.last_block AND address <> '0x0000000000000000000000000000000000000000'
                              GROUP BY address) x WHERE x.bal > 0) AS holders,
       CAST(coalesce((SELECT sum(bal) FROM (SELECT address, sum(block_change) AS bal FROM deltas
                              WHERE block_number <= d.last_block AND address <> '0x0000000000000000000000000000000000000000'
                              GROUP BY address) x WHERE x.bal > 0), 0) AS DECIMAL(38,0)) AS supply
FROM days d
