-- uses ledger_tables.sql
, snap AS (SELECT * FROM delegate_power WHERE block_number <= 17000000
           QUALIFY row_number() OVER (PARTITION BY delegate_address ORDER BY block_number DESC, log_index DESC) = 1)
SELECT delegate_address, voting_power, row_number() OVER (ORDER BY voting_power DESC, delegate_address) AS rank FROM snap
