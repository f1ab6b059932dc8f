SELECT DISTINCT block_number FROM chain_events
WHERE block_timestamp IS NULL AND block_number NOT IN (SELECT block_number FROM block_times)
