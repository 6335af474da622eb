-- Wallet recharges and limit credits together.
SELECT 'wallet' AS route, unique_identification_no AS log_id, retailer_wallet_id AS wallet_id,
       transfer_date AS credit_time, amount_transferred AS amount
FROM wallet_ledger
WHERE comments = 'recharge'
UNION ALL
SELECT 'limit', source_txn_id, NULL, txn_date_time, amount
FROM limit_credit_ledger
