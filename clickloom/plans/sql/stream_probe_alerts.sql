-- Large payments whose directly preceding transaction of the account is tiny and at most a minute older.
WITH neighbours AS (
    SELECT account_id, txn_id, txn_ts, amount,
           lag(txn_id) OVER w AS probe_txn_id, lag(txn_ts) OVER w AS probe_ts, lag(amount) OVER w AS probe_amount
    FROM (SELECT DISTINCT * FROM account_txns)
    WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id)
)
SELECT account_id, txn_id, probe_txn_id
FROM neighbours
WHERE amount > 500 AND NOT isnan(amount) AND probe_amount > 0 AND probe_amount < 1
  AND txn_ts - probe_ts <= INTERVAL 1 MINUTE
