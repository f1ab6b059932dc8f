WITH resume AS (
    SELECT k.event_type, coalesce(max(e.block_number) + 1, 13533418) AS next_block
    FROM (VALUES ('Transfer'), ('DelegateChanged'), ('DelegateVotesChanged')) k(event_type)
    LEFT JOIN chain_events e ON e.event_type = k.event_type GROUP BY k.event_type
), norm AS (
    SELECT d.event AS event_type, CASE d.event
             WHEN 'Transfer' THEN '{"from": "' || lower(d.args['from']) || '", "to": "' || lower(d.args['to']) || '", "value": ' || d.args['value'] || '}'
             WHEN 'DelegateChanged' THEN '{"delegator": "' || lower(d.args['delegator']) || '", "fromDelegate": "' || lower(d.args['fromDelegate']) || '", "toDelegate": "' || lower(d.args['toDelegate']) || '"}'
             WHEN 'DelegateVotesChanged' THEN '{"delegate": "' || lower(d.args['delegate']) || '", "previousBalance": ' || d.args['previousBalance'] || ', "newBalance": ' || d.args['newBalance'] || '}'
           END AS args,
           d.logIndex AS log_index, d.transactionIndex AS transaction_index,
           '0x' || lower(hex(d.transactionHash)) AS transaction_hash, lower(d.address) AS address,
           '0x' || lower(hex(d.blockHash)) AS block_hash, d.blockNumber AS block_number
    FROM decoded_logs d JOIN resume r ON r.event_type = d.event
    WHERE d.blockNumber >= r.next_block AND d.blockNumber <= 20433417
), fresh AS (
    SELECT DISTINCT ON (event_type, transaction_hash, log_index) * FROM norm n
    WHERE NOT EXISTS (SELECT 1 FROM chain_events e WHERE e.event_type = n.event_type AND e.log_index = n.log_index
                      AND regexp_replace(lower(e.transaction_hash), '^0x', '') = substr(n.transaction_hash, 3))
    ORDER BY event_type, transaction_hash, log_index, block_number, block_hash, args
)
SELECT (SELECT coalesce(max(id), 0) FROM chain_events) + row_number() OVER (ORDER BY f.block_number, f.log_index, f.event_type) AS id,
       f.event_type, f.args, f.log_index, f.transaction_index, f.transaction_hash, f.address, f.block_hash, f.block_number,
       t.block_timestamp
FROM fresh f LEFT JOIN (SELECT block_number, max(block_timestamp) AS block_timestamp FROM block_times GROUP BY 1) t USING (block_number)
