-- uses ledger_tables.sql
, top AS (SELECT address, current_balance AS balance, latest_block_number AS block_number,
                 row_number() OVER (ORDER BY current_balance DESC, address) AS rank
          FROM current_balances WHERE current_balance > 0 ORDER BY current_balance DESC, address LIMIT 1000)
SELECT address, rank, balance, block_number FROM top WHERE address IN (SELECT lower(address) FROM probes)
