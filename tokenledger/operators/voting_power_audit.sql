-- uses ledger_tables.sql
, choices AS (
    SELECT delegator, delegate, block_number AS since,
           lead(block_number, 1, 9223372036854775807) OVER (PARTITION BY delegator ORDER BY block_number) AS until
    FROM (SELECT * FROM delegation_changes
          QUALIFY row_number() OVER (PARTITION BY delegator, block_number ORDER BY log_index DESC, transaction_hash) = 1)
), levels AS (
    SELECT address, balance, block_number AS since,
           lead(block_number, 1, 9223372036854775807) OVER (PARTITION BY address ORDER BY block_number) AS until
    FROM history
), spans AS (
    SELECT c.delegate, l.balance, greatest(c.since, l.since) AS since, least(c.until, l.until) AS until
    FROM choices c JOIN levels l ON l.address = c.delegator AND l.since < c.until AND c.since < l.until
), logged AS (
    SELECT delegate_address, block_number,
           voting_power - lag(voting_power, 1, 0) OVER (PARTITION BY delegate_address ORDER BY block_number) AS step
    FROM (SELECT * FROM delegate_power
          QUALIFY row_number() OVER (PARTITION BY delegate_address, block_number ORDER BY log_index DESC) = 1)
), steps AS (
    SELECT delegate AS delegate_address, since AS block_number, balance AS rebuilt, 0 AS logged FROM spans
    UNION ALL SELECT delegate, until, -balance, 0 FROM spans WHERE until < 9223372036854775807
    UNION ALL SELECT delegate_address, block_number, 0, step FROM logged
), summed AS (
    SELECT delegate_address, block_number, sum(rebuilt) AS rebuilt, sum(logged) AS logged FROM steps
    WHERE delegate_address <> '0x0000000000000000000000000000000000000000'
    GROUP BY ALL HAVING sum(rebuilt) <> 0 OR sum(logged) <> 0
), totals AS (
    SELECT delegate_address, block_number,
           sum(logged) OVER w AS logged_power, sum(rebuilt) OVER w AS rebuilt_power
    FROM summed WINDOW w AS (PARTITION BY delegate_address ORDER BY block_number)
)
SELECT delegate_address, block_number, CAST(logged_power AS DECIMAL(38,0)) AS logged_power,
       CAST(rebuilt_power AS DECIMAL(38,0)) AS rebuilt_power,
       CAST(logged_power - rebuilt_power AS DECIMAL(38,0)) AS difference
FROM totals
