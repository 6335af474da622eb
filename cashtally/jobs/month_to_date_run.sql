-- The reconciliation from the first of the month, against all files delivered by the run date.
WITH dates AS (
    SELECT date_trunc('month', mid_month_run_date - 1)::DATE AS first_date,
           mid_month_run_date - 1 AS last_date
    FROM dates
), statement_lines AS (
    SELECT *
    FROM statement_lines
    WHERE regexp_matches(file_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/')
      AND try_strptime(file_path[1:10], '%Y/%m/%d') BETWEEN DATE '0001-01-01' AND $last_date + 1
), bank_statement AS $statement_history_upsert
SELECT * FROM $transaction_reconciliation
