-- One alert per transaction.
SELECT account_id, txn_id FROM account_txns
