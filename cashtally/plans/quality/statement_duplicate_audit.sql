WITH ranked AS (
    SELECT *, date_trunc('second', transaction_date) AS deposit_second,
           row_number() OVER (
               PARTITION BY cdm_card_num, deposit_second ORDER BY transaction_id, transaction_amount
           ) AS place
    FROM bank_statement
    WHERE transaction_date IS NOT NULL
)
SELECT cdm_card_num, deposit_second, count(*) AS row_count,
       min(transaction_id) FILTER (place = 1) AS kept_transaction_id,
       min(transaction_amount) FILTER (place = 1) AS kept_amount,
       coalesce(sum(transaction_amount) FILTER (place > 1), 0) AS dropped_amount,
       count(DISTINCT transaction_id) AS distinct_ids,
       count(DISTINCT transaction_amount) AS distinct_amounts,
       distinct_ids > 1 AND distinct_amounts > 1 AS may_be_real
FROM ranked
GROUP BY cdm_card_num, deposit_second
HAVING count(*) > 1
