-- uses ledger_tables.sql
SELECT p.probe_id, lower(p.address) AS address, p.block_number,
       CAST(coalesce((SELECT d.voting_power FROM delegate_power d WHERE d.delegate_address = lower(p.address)
                      AND d.block_number <= p.block_number ORDER BY d.block_number DESC, d.log_index DESC LIMIT 1), 0) AS DECIMAL(38,0)) AS voting_power
FROM probes p
