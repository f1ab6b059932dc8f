SELECT r.block_number, b.block_timestamp,
       CASE WHEN b.block_timestamp IS NULL THEN 'block not found: ' || CAST(r.block_number AS VARCHAR) END AS error
FROM (SELECT DISTINCT block_number FROM chain_events WHERE block_timestamp IS NULL) r
LEFT JOIN (SELECT block_number, max(block_timestamp) AS block_timestamp FROM block_times GROUP BY 1) b USING (block_number)
