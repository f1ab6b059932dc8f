-- uses ledger_tables.sql
, after AS (SELECT * FROM delegate_power WHERE block_number <= 17000000
           QUALIFY row_number() OVER (PARTITION BY delegate_address ORDER BY block_number DESC, log_index DESC) = 1),
before AS (SELECT * FROM delegate_power WHERE block_number <= 16000000
           QUALIFY row_number() OVER (PARTITION BY delegate_address ORDER BY block_number DESC, log_index DESC) = 1)
SELECT a.delegate_address, CAST(coalesce(b.voting_power, 0) AS DECIMAL(38,0)) AS power_before, a.voting_power AS power_after,
       CAST(a.voting_power - coalesce(b.voting_power, 0) AS DECIMAL(38,0)) AS change
FROM after a LEFT JOIN before b USING (delegate_address)
