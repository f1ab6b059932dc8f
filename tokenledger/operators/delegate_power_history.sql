-- uses ledger_tables.sql
SELECT * FROM delegate_power WHERE delegate_address = '0xa169492975cc5d53001cd76bb714516429dbf37c'
  AND block_number BETWEEN 14000000 AND 16000000
