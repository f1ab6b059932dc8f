-- uses ledger_tables.sql
, parties AS (SELECT from_address AS address, to_address AS other, 1 AS sent, 0 AS received, block_number FROM transfers
              UNION ALL SELECT to_address, from_address, 0, 1, block_number FROM transfers)
SELECT address, min(block_number) AS first_block, max(block_number) AS last_block,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received,
       count(DISTINCT other) FILTER (WHERE other <> address) AS counterparties
FROM parties GROUP BY address
