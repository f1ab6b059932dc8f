-- uses ledger_tables.sql
, months AS (
    SELECT CAST(date_trunc('month', c.day) AS DATE) AS month, max(block_number) AS last_block
    FROM transfers JOIN clock c USING (block_number) GROUP BY ALL
), balances AS (
    SELECT m.month, h.address, arg_max(h.balance, h.block_number) AS balance
    FROM months m JOIN history h ON h.block_number <= m.last_block
    WHERE h.address <> '0x0000000000000000000000000000000000000000'
    GROUP BY ALL
), holding AS (
    SELECT *, min(month) OVER (PARTITION BY address) AS cohort FROM balances WHERE balance > 0
), sizes AS (
    SELECT cohort, count(*) AS size FROM holding WHERE month = cohort GROUP BY cohort
)
SELECT s.cohort, m.month, count(h.address) AS holders,
       CAST(coalesce(sum(h.balance), 0) AS DECIMAL(38,0)) AS balance,
       CAST(count(h.address) AS DOUBLE) / s.size AS share
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN holding h ON h.cohort = s.cohort AND h.month = m.month
GROUP BY s.cohort, m.month, s.size
