WITH checks AS (
    SELECT id,
           list_filter([
             CASE WHEN id IS NULL OR event_type IS NULL OR args IS NULL OR log_index IS NULL OR transaction_index IS NULL
                       OR transaction_hash IS NULL OR address IS NULL OR block_hash IS NULL OR block_number IS NULL THEN 'null_column' END,
             CASE WHEN length(event_type) > 50 OR length(transaction_hash) > 66 OR length(block_hash) > 66 OR length(address) > 42 THEN 'too_long' END,
             CASE WHEN args IS NULL OR NOT json_valid(args) OR json_type(CASE WHEN json_valid(args) THEN args END) <> 'OBJECT' THEN 'bad_json' END,
             CASE WHEN row_number() OVER (PARTITION BY event_type, log_index, regexp_replace(lower(transaction_hash), '^0x', '') ORDER BY id) > 1 THEN 'duplicate_key' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM chain_events
)
SELECT id, reasons FROM checks WHERE len(reasons) > 0
