WITH requests AS (
    SELECT log_date_time::DATE AS report_date, count(*) AS request_count,
           sum(amount) FILTER (processing_status = 'S') AS success_amount,
           sum(amount) FILTER (processing_status = 'F') AS failed_amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
    GROUP BY ALL
), ledger AS (
    SELECT transfer_date::DATE AS report_date, sum(amount_transferred) AS amount
    FROM wallet_ledger WHERE comments = 'recharge' GROUP BY ALL
), limits AS (
    SELECT day AS report_date, sum(credit.amount) AS amount
    FROM limit_credit_ledger credit
    JOIN $distinct_accepts accepts ON accepts.log_id = source_txn_id AND day = txn_date_time::DATE
    JOIN request_log ON request_log.log_id = source_txn_id
    GROUP BY ALL
), bank AS (
    SELECT transaction_date::DATE AS report_date, sum(transaction_amount) AS amount
    FROM $counted_deposits GROUP BY ALL
)
SELECT report_date, request_count, success_amount, failed_amount,
       coalesce(success_amount, 0) + coalesce(failed_amount, 0) AS net_amount,
       coalesce(ledger.amount, 0) AS ledger_amount,
       coalesce(limits.amount, 0) AS replenishment_amount,
       ledger_amount + replenishment_amount AS credited_amount,
       coalesce(bank.amount, 0) AS bank_amount,
       coalesce(success_amount, 0) - credited_amount AS diff_credited,
       net_amount - bank_amount AS diff_bank
FROM requests
LEFT JOIN ledger USING (report_date)
LEFT JOIN limits USING (report_date)
LEFT JOIN bank USING (report_date)
