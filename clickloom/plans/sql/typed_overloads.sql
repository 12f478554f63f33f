-- Sum of two longs, doubled amount as DECIMAL(12,3), and the int x = txn_id mod 2^31 as text and epoch seconds.
SELECT txn_id, txn_id + account_id AS long_sum, CAST(amount + amount AS DECIMAL(12,3)) AS dec_sum,
       CAST(txn_id % 2147483648 AS VARCHAR) AS id_text, make_timestamp((txn_id % 2147483648) * 1000000) AS id_time
FROM account_txns
