-- uses ledger_tables.sql
SELECT delegate_address, voting_power, block_number, block_timestamp, log_index FROM current_power
