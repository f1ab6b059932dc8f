SELECT id, event_type, block_number, log_index, transaction_hash, args FROM chain_events
WHERE event_type = 'Transfer' AND block_number BETWEEN 15000000 AND 15500000
  AND CASE WHEN json_valid(args) AND json_type(CASE WHEN json_valid(args) THEN args END) = 'OBJECT'
      THEN lower(json_extract_string(args, '$.to')) = '0xe6cf2e0b01776ef0f35a8fd7baa21c5e4f602ba1' ELSE false END
