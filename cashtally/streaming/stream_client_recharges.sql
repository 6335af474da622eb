SELECT retailer_id, count(*) AS recharge_rows,
       coalesce(sum(amount_transferred), 0) AS recharge_amount, max(transfer_date) AS last_recharge
FROM wallet_ledger
LEFT JOIN (SELECT DISTINCT * FROM client_dim WHERE retailer_id IS NOT NULL)
       ON ret_wallet_id = retailer_wallet_id
WHERE comments = 'recharge'
GROUP BY ALL
