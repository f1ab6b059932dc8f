WITH r AS (SELECT k.event_type, coalesce(max(e.block_number) + 1, 13533418) AS next_block
           FROM (VALUES ('Transfer'), ('DelegateChanged'), ('DelegateVotesChanged')) k(event_type)
           LEFT JOIN chain_events e ON e.event_type = k.event_type GROUP BY k.event_type)
SELECT event_type, CAST(s AS BIGINT) AS range_start, CAST(least(s + 99999, 20433417) AS BIGINT) AS range_end
FROM r, unnest(generate_series(next_block, 20433417, 100000)) AS g(s)
WHERE next_block <= 20433417
