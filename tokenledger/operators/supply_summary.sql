-- uses ledger_tables.sql
SELECT CAST(coalesce(sum(value) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS minted,
       CAST(coalesce(sum(value) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS burned,
       CAST(coalesce(sum(value) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000'), 0)
            - coalesce(sum(value) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS supply,
       (SELECT count(*) FROM current_balances WHERE address <> '0x0000000000000000000000000000000000000000' AND current_balance > 0) AS holders,
       (SELECT count(*) FROM current_balances WHERE address <> '0x0000000000000000000000000000000000000000' AND current_balance < 0) AS negative_accounts,
       max(block_number) AS last_block
FROM transfers
