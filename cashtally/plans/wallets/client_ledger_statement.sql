SELECT retailer_id, transfer_date::DATE AS statement_date, count(*) AS entries,
       coalesce(sum(amount_transferred) FILTER (comments = 'recharge'), 0) AS recharge_amount,
       coalesce(sum(amount_transferred) FILTER (comments = 'charge'), 0) AS charge_amount,
       coalesce(sum(amount_transferred) FILTER (comments = 'charge-reversed'), 0)
           AS reversed_amount,
       recharge_amount - charge_amount + reversed_amount AS net_amount
FROM wallet_ledger
LEFT JOIN (SELECT DISTINCT * FROM client_dim WHERE retailer_id IS NOT NULL)
       ON ret_wallet_id = retailer_wallet_id
WHERE transfer_date IS NOT NULL AND comments IN ('recharge', 'charge', 'charge-reversed')
GROUP BY retailer_id, statement_date
