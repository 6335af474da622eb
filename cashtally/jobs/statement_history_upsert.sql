SELECT request_id, cdm_card_num, transaction_id, transaction_amount, transaction_date,
       fncl_posted_date, time_of_deposit, date_trunc('second', transaction_date) AS deposit_second,
       CASE count(file_path) OVER deposit
           WHEN 0 THEN 'kept' WHEN count(*) OVER deposit THEN 'inserted' ELSE 'updated'
       END AS merge_action
FROM (
    SELECT * FROM bank_statement
    UNION ALL BY NAME
    SELECT * FROM $parsed_lines WHERE reason IS NULL
)
WHERE transaction_date IS NOT NULL
WINDOW deposit AS (PARTITION BY cdm_card_num, date_trunc('second', transaction_date))
QUALIFY row_number() OVER (
    deposit
    ORDER BY file_path DESC NULLS LAST, transaction_id, transaction_amount, request_id,
             transaction_date, fncl_posted_date, time_of_deposit
) = 1
