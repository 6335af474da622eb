SELECT sum(credit.amount) AS amount, status AS replenishment_status, agg_id AS replenishment_reason
FROM $distinct_accepts accepts
JOIN limit_credit_ledger credit ON source_txn_id = accepts.log_id
JOIN request_log ON request_log.log_id = accepts.log_id
WHERE accepts.day = $report_date AND txn_date_time::DATE = $report_date AND agg_id = 'AGG_A'
GROUP BY ALL
