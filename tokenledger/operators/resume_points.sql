SELECT k.event_type, coalesce(max(e.block_number) + 1, 13533418) AS next_block
FROM (VALUES ('Transfer'), ('DelegateChanged'), ('DelegateVotesChanged')) k(event_type)
LEFT JOIN chain_events e ON e.event_type = k.event_type GROUP BY k.event_type
