-- uses ledger_tables.sql
SELECT p.delegate_address, c.day, p.voting_power, p.block_number, p.log_index
FROM delegate_power p JOIN clock c USING (block_number)
QUALIFY row_number() OVER (PARTITION BY p.delegate_address, c.day ORDER BY p.block_number DESC, p.log_index DESC) = 1
