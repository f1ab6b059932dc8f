WITH fetched AS (
    SELECT event AS event_type, lower(hex(transactionHash)) AS tx, logIndex AS log_index,
           min(blockNumber) AS block_number
    FROM decoded_logs GROUP BY ALL
), stored AS (
    SELECT event_type, regexp_replace(lower(transaction_hash), '^0x', '') AS tx, log_index,
           min(block_number) FILTER (
               block_number >= (SELECT min(blockNumber) FROM decoded_logs)
           ) AS block_number,
           true AS known
    FROM chain_events GROUP BY ALL
)
SELECT event_type, '0x' || tx AS transaction_hash, log_index,
       coalesce(f.block_number, s.block_number) AS block_number,
       CASE WHEN f.block_number IS NULL THEN 'removed'
            WHEN s.known IS NULL THEN 'added' ELSE 'kept' END AS outcome
FROM fetched f FULL JOIN stored s USING (event_type, tx, log_index)
WHERE f.block_number IS NOT NULL OR s.block_number IS NOT NULL
