SELECT block_number, count(DISTINCT regexp_replace(lower(block_hash), '^0x', '')) AS n_hashes, count(*) AS n_rows
FROM chain_events GROUP BY block_number HAVING count(DISTINCT regexp_replace(lower(block_hash), '^0x', '')) > 1
