WITH norm AS (
    SELECT event AS event_type,
           CASE event
             WHEN 'Transfer' THEN '{"from": "' || lower(args['from']) || '", "to": "' || lower(args['to']) || '", "value": ' || args['value'] || '}'
             WHEN 'DelegateChanged' THEN '{"delegator": "' || lower(args['delegator']) || '", "fromDelegate": "' || lower(args['fromDelegate']) || '", "toDelegate": "' || lower(args['toDelegate']) || '"}'
             WHEN 'DelegateVotesChanged' THEN '{"delegate": "' || lower(args['delegate']) || '", "previousBalance": ' || args['previousBalance'] || ', "newBalance": ' || args['newBalance'] || '}'
           END AS args,
           logIndex AS log_index, transactionIndex AS transaction_index,
           '0x' || lower(hex(transactionHash)) AS transaction_hash, lower(address) AS address,
           '0x' || lower(hex(blockHash)) AS block_hash, blockNumber AS block_number
    FROM decoded_logs
), fresh AS (
    SELECT DISTINCT ON (event_type, transaction_hash, log_index) * FROM norm n
    WHERE NOT EXISTS (SELECT 1 FROM chain_events e WHERE e.event_type = n.event_type AND e.log_index = n.log_index
                      AND regexp_replace(lower(e.transaction_hash), '^0x', '') = substr(n.transaction_hash, 3))
    ORDER BY event_type, transaction_hash, log_index, block_number, block_hash, args
)

SELECT (SELECT coalesce(max(id), 0) FROM chain_events) + row_number() OVER (ORDER BY block_number, log_index, event_type) AS id,
       event_type, args, log_index, transaction_index, transaction_hash, address, block_hash, block_number,
       NULL::BIGINT AS block_timestamp
FROM fresh
