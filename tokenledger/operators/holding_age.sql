-- uses ledger_tables.sql
, receipts AS (
    SELECT to_address AS address, block_number, value,
           sum(value) OVER (PARTITION BY to_address ORDER BY block_number DESC, log_index DESC, transaction_hash
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - value AS later
    FROM transfers WHERE from_address <> to_address
), held AS (
    SELECT r.address, r.block_number, least(r.value, b.current_balance - r.later) AS amount
    FROM receipts r JOIN current_balances b USING (address)
    WHERE b.current_balance > r.later AND r.value > 0
      AND r.address <> '0x0000000000000000000000000000000000000000'
)
SELECT CAST(date_trunc('month', c.day) AS DATE) AS month, CAST(sum(h.amount) AS DECIMAL(38,0)) AS amount,
       count(DISTINCT h.address) AS holders
FROM held h LEFT JOIN clock c USING (block_number)
GROUP BY ALL
