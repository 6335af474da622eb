SELECT *, count(*) OVER same_second AS group_rows
FROM bank_statement
WINDOW same_second AS (PARTITION BY cdm_card_num, date_trunc('second', transaction_date))
QUALIFY row_number() OVER (
    same_second
    ORDER BY transaction_id, transaction_amount, request_id, transaction_date, fncl_posted_date,
             time_of_deposit
) = 1
