SELECT r.address, r.topics, r.data, r.block_number, r.block_hash, r.transaction_hash, r.transaction_index, r.log_index,
       CAST(19900000 + ((r.block_number - 19900000) // 100000) * 100000 AS BIGINT) AS range_start,
       CAST(least(19900000 + ((r.block_number - 19900000) // 100000) * 100000 + 99999, 20433417) AS BIGINT) AS range_end
FROM raw_logs r
WHERE lower(r.address) = '0x952b9bd08ce686d38aed452c8b80786bd92f749d'
  AND lower(r.topics[1]) = (SELECT lower(topic0) FROM event_specs WHERE event_name = 'Transfer')
  AND r.block_number BETWEEN 19900000 AND 20433417
