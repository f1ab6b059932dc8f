SELECT e.id, e.event_type, e.args, e.log_index, e.transaction_index, e.transaction_hash, e.address, e.block_hash,
       e.block_number, coalesce(e.block_timestamp, b.block_timestamp) AS block_timestamp, e.created_at
FROM chain_events e LEFT JOIN (SELECT block_number, max(block_timestamp) AS block_timestamp FROM block_times GROUP BY 1) b
  USING (block_number)
