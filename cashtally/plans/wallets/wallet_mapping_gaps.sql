WITH wallets AS (
    SELECT retailer_wallet_id AS wallet_id, count(*) AS recharge_rows,
           coalesce(sum(amount_transferred), 0) AS recharge_amount
    FROM wallet_ledger
    WHERE comments = 'recharge'
    GROUP BY ALL
)
SELECT wallet_id, count(ret_wallet_id) AS mapping_rows, count(DISTINCT retailer_id) AS owners,
       recharge_rows, recharge_amount, recharge_amount * (mapping_rows - 1) AS misstatement,
       CASE WHEN mapping_rows = 0 THEN 'unmapped' WHEN owners > 1 THEN 'shared'
            ELSE 'repeated' END AS problem
FROM wallets LEFT JOIN client_dim ON ret_wallet_id = wallet_id
GROUP BY wallet_id, recharge_rows, recharge_amount
HAVING mapping_rows <> 1
