-- Holds if all rows arrive in one batch. Otherwise an earlier batch's row wins its second.
SELECT * EXCLUDE (group_rows), date_trunc('second', transaction_date) AS deposit_second
FROM $statement_dedupe
WHERE transaction_date IS NOT NULL
