-- The distinct complete bank rows that no request names.
SELECT DISTINCT transaction_id, cdm_card_num, transaction_amount, transaction_date
FROM bank_statement ANTI JOIN request_log ON ref_no = transaction_id
WHERE cdm_card_num IS NOT NULL AND transaction_amount IS NOT NULL AND transaction_date IS NOT NULL
