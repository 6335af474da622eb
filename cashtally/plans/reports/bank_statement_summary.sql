SELECT sum(transaction_amount) AS amount, transaction_date::DATE AS report_date
FROM $counted_deposits
WHERE transaction_date::DATE = $report_date
GROUP BY ALL
