SELECT transfer_date::DATE AS report_date, comments, trans_type, sum(amount_transferred) AS amount
FROM wallet_ledger
WHERE transfer_date::DATE = $report_date AND comments IN ('recharge', 'charge', 'charge-reversed')
GROUP BY ALL
