SELECT 'request' AS report, log_date_time::DATE AS report_date, processing_status AS category,
       processing_desc AS detail, count(*) AS row_count, sum(amount) AS amount
FROM request_log
WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'ledger', transfer_date::DATE, comments, trans_type, count(*), sum(amount_transferred)
FROM wallet_ledger
WHERE comments IN ('recharge', 'charge', 'charge-reversed') AND transfer_date IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'bank', transaction_date::DATE, NULL, NULL, count(*), sum(transaction_amount)
FROM $counted_deposits
GROUP BY ALL
