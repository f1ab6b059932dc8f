-- uses ledger_tables.sql
SELECT c.day, count(*) AS transfers, CAST(sum(t.value) AS DECIMAL(38,0)) AS volume,
       count(DISTINCT t.from_address) AS senders, count(DISTINCT t.to_address) AS receivers,
       count(*) FILTER (WHERE t.value = 0) AS zero_value,
       count(*) FILTER (WHERE t.from_address = '0x0000000000000000000000000000000000000000') AS mints
FROM transfers t JOIN clock c USING (block_number) GROUP BY c.day
