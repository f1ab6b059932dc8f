-- uses ledger_tables.sql
, blocks AS (
    SELECT DISTINCT block_number FROM chain_events
), known AS (
    SELECT block_number, block_timestamp AS t FROM clock SEMI JOIN blocks USING (block_number)
), times AS (
    SELECT b.block_number, coalesce(k.t, (SELECT arg_min(t, block_number) FROM known)) AS t
    FROM blocks b ASOF LEFT JOIN known k ON b.block_number >= k.block_number
), finish AS (
    SELECT max(t) AS last_t FROM times
), spans AS (
    SELECT p.delegate_address, CAST(p.voting_power AS DOUBLE) AS power, t,
           coalesce(lead(t) OVER held, last_t) AS until,
           date_trunc('month', make_timestamp(first_value(t) OVER held * 1000000)) AS first_month
    FROM delegate_power p JOIN times USING (block_number) CROSS JOIN finish
    WINDOW held AS (PARTITION BY p.delegate_address ORDER BY p.block_number, p.log_index)
), months AS (
    SELECT m, epoch(m) AS start, least(epoch(m + INTERVAL 1 MONTH), last_t) AS stop
    FROM (SELECT last_t, unnest(range(TIMESTAMP '1970-01-01', make_timestamp(last_t * 1000000), INTERVAL 1 MONTH)) AS m
          FROM finish)
), averages AS (
    SELECT delegate_address, CAST(m AS DATE) AS month,
           sum(power * greatest(0, least(until, stop) - greatest(t, start))) / any_value(stop - start) AS average_power
    FROM spans JOIN months ON m >= first_month
    GROUP BY delegate_address, m
)
SELECT *, average_power / nullif(sum(average_power) OVER (PARTITION BY month), 0) AS share FROM averages
