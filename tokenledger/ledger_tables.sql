-- The ledger's tables (transfers, changes, history, clock and so on) that other statements build on.
WITH base AS (
    SELECT *, regexp_replace(lower(transaction_hash), '^0x', '') AS tx_key FROM chain_events
), firsts AS (
    SELECT * FROM base
    QUALIFY row_number() OVER (PARTITION BY event_type, tx_key, log_index ORDER BY id) = 1
), valid AS (
    SELECT *, CASE WHEN json_valid(args) AND json_type(CASE WHEN json_valid(args) THEN args END) = 'OBJECT' THEN args END AS jargs
    FROM firsts
), transfers AS (
    SELECT '0x' || tx_key AS transaction_hash, log_index,
           lower(json_extract_string(jargs, '$.from')) AS from_address,
           lower(json_extract_string(jargs, '$.to')) AS to_address,
           CAST(json_extract_string(jargs, '$.value') AS DECIMAL(38,0)) AS value,
           block_number
    FROM valid
    WHERE event_type = 'Transfer' AND json_extract_string(jargs, '$.from') IS NOT NULL
      AND json_extract_string(jargs, '$.to') IS NOT NULL AND json_extract_string(jargs, '$.value') IS NOT NULL
), delegation_changes AS (
    SELECT '0x' || tx_key AS transaction_hash, log_index,
           lower(json_extract_string(jargs, '$.delegator')) AS delegator,
           lower(json_extract_string(jargs, '$.toDelegate')) AS delegate,
           lower(json_extract_string(jargs, '$.fromDelegate')) AS prior_delegate,
           block_number, block_timestamp
    FROM valid
    WHERE event_type = 'DelegateChanged' AND json_extract_string(jargs, '$.delegator') IS NOT NULL
      AND json_extract_string(jargs, '$.fromDelegate') IS NOT NULL AND json_extract_string(jargs, '$.toDelegate') IS NOT NULL
), delegate_power AS (
    SELECT lower(json_extract_string(jargs, '$.delegate')) AS delegate_address,
           CAST(json_extract_string(jargs, '$.newBalance') AS DECIMAL(38,0)) AS voting_power,
           block_number, block_timestamp, log_index
    FROM valid
    WHERE event_type = 'DelegateVotesChanged' AND json_extract_string(jargs, '$.delegate') IS NOT NULL
      AND json_extract_string(jargs, '$.previousBalance') IS NOT NULL AND json_extract_string(jargs, '$.newBalance') IS NOT NULL
), changes AS (
    SELECT transaction_hash, log_index, 'debit' AS side, from_address AS address,
           CAST(0 - value AS DECIMAL(38,0)) AS change, block_number FROM transfers
    UNION ALL
    SELECT transaction_hash, log_index, 'credit' AS side, to_address AS address,
           value AS change, block_number FROM transfers
), deltas AS (
    SELECT address, block_number, CAST(sum(change) AS DECIMAL(38,0)) AS block_change
    FROM changes GROUP BY address, block_number
), history AS (
    SELECT address, block_number, block_change,
           CAST(sum(block_change) OVER (PARTITION BY address ORDER BY block_number
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS balance
    FROM deltas
), current_balances AS (
    SELECT address, max(block_number) AS latest_block_number,
           CAST(sum(change) AS DECIMAL(38,0)) AS current_balance
    FROM changes GROUP BY address
), current_power AS (
    SELECT * FROM delegate_power
    QUALIFY row_number() OVER (PARTITION BY delegate_address ORDER BY block_number DESC, log_index DESC) = 1
), current_delegations AS (
    SELECT d.delegator, CAST(coalesce(b.current_balance, 0) AS DECIMAL(38,0)) AS delegator_balance,
           d.delegate, d.prior_delegate, d.block_timestamp AS delegated_timestamp
    FROM (SELECT * FROM delegation_changes
          QUALIFY row_number() OVER (PARTITION BY delegator ORDER BY block_number DESC, log_index DESC) = 1) d
    LEFT JOIN current_balances b ON b.address = d.delegator
), clock AS (
    SELECT block_number, coalesce(max(stored), max(looked)) AS block_timestamp,
           DATE '1970-01-01' + CAST(coalesce(max(stored), max(looked)) // 86400 AS INTEGER) AS day
    FROM (SELECT block_number, block_timestamp AS stored, NULL::BIGINT AS looked FROM chain_events
          WHERE block_timestamp IS NOT NULL
          UNION ALL SELECT block_number, NULL::BIGINT, block_timestamp FROM block_times) u
    GROUP BY block_number
)
