WITH specs AS (
    SELECT lower(topic0) AS t0, event_name, inputs,
           len(list_filter(inputs, lambda x: x.indexed)) AS n_idx,
           len(list_filter(inputs, lambda x: NOT x.indexed)) AS n_data
    FROM event_specs
), logs AS (
    SELECT r.*, regexp_replace(lower(r.data), '^0x', '') AS d, s.event_name, s.inputs, s.n_idx, s.n_data,
           CASE WHEN s.event_name IS NULL THEN 'unknown_topic'
                WHEN len(r.topics) <> s.n_idx + 1 THEN 'topic_count'
                WHEN length(regexp_replace(lower(r.data), '^0x', '')) <> 64 * s.n_data THEN 'data_length' END AS reason
    FROM (SELECT DISTINCT ON (block_hash, log_index) * FROM raw_logs WHERE lower(address) = '0x952b9bd08ce686d38aed452c8b80786bd92f749d') r LEFT JOIN specs s ON lower(r.topics[1]) = s.t0
), decoded AS (
    SELECT lower(address) AS contract, event_name,
           map_from_entries(list_transform(inputs, lambda x, i: struct_pack(
               k := x.name,
               v := CASE
                   WHEN x.type = 'address' THEN '0x' || substr(CASE WHEN x.indexed THEN substr(lower(topics[len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) + 2]), 3, 64) ELSE substr(d, len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) * 64 + 1, 64) END, 25, 40)
                   WHEN x.type LIKE 'uint%' THEN CASE WHEN CASE WHEN x.indexed THEN substr(lower(topics[len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) + 2]), 3, 64) ELSE substr(d, len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) * 64 + 1, 64) END = repeat('f', 64) THEN '115792089237316195423570985008687907853269984665640564039457584007913129639935'
                        ELSE CAST(TRY_CAST('0x' || CASE WHEN x.indexed THEN substr(lower(topics[len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) + 2]), 3, 64) ELSE substr(d, len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) * 64 + 1, 64) END AS UHUGEINT) AS VARCHAR) END
                   ELSE '0x' || CASE WHEN x.indexed THEN substr(lower(topics[len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) + 2]), 3, 64) ELSE substr(d, len(list_filter(inputs[1:i-1], lambda y: y.indexed = x.indexed)) * 64 + 1, 64) END
               END))) AS args,
           block_number, lower(block_hash) AS block_hash, lower(transaction_hash) AS transaction_hash,
           transaction_index, log_index
    FROM logs WHERE reason IS NULL
)

SELECT args['claimant'] AS claimant, count(*) AS claims, CAST(sum(CAST(args['amount'] AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS amount,
       min(block_number) AS first_block
FROM decoded WHERE event_name = 'Claim' GROUP BY args['claimant']
