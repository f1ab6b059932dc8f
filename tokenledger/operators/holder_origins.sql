-- uses ledger_tables.sql
, receipts AS (
    SELECT to_address AS address, from_address AS first_sender, block_number AS first_block, log_index
    FROM transfers
    WHERE value > 0 AND from_address <> to_address
      AND to_address <> '0x0000000000000000000000000000000000000000'
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_number, log_index, transaction_hash) = 1
), parents AS (
    SELECT r.address, s.address AS parent
    FROM receipts r JOIN receipts s ON s.address = r.first_sender
     AND (s.first_block, s.log_index) < (r.first_block, r.log_index)
), chains AS (
    SELECT * FROM (
        WITH RECURSIVE chain AS (
            SELECT address, address AS above, 0 AS steps FROM receipts
            UNION ALL
            SELECT c.address, p.parent, c.steps + 1 FROM chain c JOIN parents p ON p.address = c.above
        )
        SELECT * FROM chain
    )
)
SELECT r.address, r.first_sender, r.first_block, t.origin, t.steps, b.brought_in
FROM receipts r
JOIN (SELECT address, arg_max(above, steps) AS origin, CAST(max(steps) AS BIGINT) AS steps
      FROM chains GROUP BY address) t USING (address)
JOIN (SELECT above AS address, count(*) - 1 AS brought_in FROM chains GROUP BY above) b USING (address)
