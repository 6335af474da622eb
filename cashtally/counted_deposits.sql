-- The dated bank rows that count: one per card and whole second.
SELECT *
FROM bank_statement
WHERE transaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cdm_card_num, date_trunc('second', transaction_date)
    ORDER BY transaction_id NULLS LAST, transaction_amount NULLS LAST, transaction_date
) = 1
