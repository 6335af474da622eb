-- The reports see the day before the run date, and the staged lines as the bank statement.
WITH dates AS (
    SELECT run_date, run_date - 1 AS report_date, run_date - 1 AS first_date,
           run_date - 1 AS last_date
    FROM dates
), bank_statement AS $statement_landing
SELECT 'statement_landing' AS table_name, count(*) AS row_count,
       coalesce(sum(transaction_amount), 0) AS control_total
FROM bank_statement
UNION ALL
SELECT 'transaction_reconciliation', count(*), coalesce(sum(bank_amount), 0)
FROM $transaction_reconciliation
UNION ALL
SELECT 'card_limit_detail', count(*), coalesce(sum(max_card_amount), 0) FROM $card_limit_detail
UNION ALL
SELECT 'ledger_summary', count(*), coalesce(sum(amount), 0) FROM $ledger_summary
UNION ALL
SELECT 'replenishment_summary', count(*), coalesce(sum(amount), 0) FROM $replenishment_summary
UNION ALL
SELECT 'request_log_summary', count(*), coalesce(sum(amount), 0) FROM $request_log_summary
UNION ALL
SELECT 'bank_statement_summary', count(*), coalesce(sum(amount), 0) FROM $bank_statement_summary
UNION ALL
SELECT 'daily_tracker', count(*), coalesce(sum(diff_bank), 0) FROM $daily_tracker
