-- uses ledger_tables.sql
SELECT p.probe_id, lower(p.address) AS address, p.block_number,
       CAST(coalesce((SELECT h.balance FROM history h WHERE h.address = lower(p.address)
                      AND h.block_number <= p.block_number ORDER BY h.block_number DESC LIMIT 1), 0) AS DECIMAL(38,0)) AS balance
FROM probes p
