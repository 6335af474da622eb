WITH pairs AS (
    SELECT *, abs(epoch_us(log_date_time) - epoch_us(transaction_date)) AS gap
    FROM $open_bank_rows bank
    LEFT JOIN $open_requests requests
           ON card_no = cdm_card_num AND amount = transaction_amount
          AND log_date_time BETWEEN transaction_date - INTERVAL 300 SECOND
                                AND transaction_date + INTERVAL 300 SECOND
)
SELECT transaction_id, cdm_card_num, transaction_amount, transaction_date,
       first(log_id ORDER BY gap, log_date_time, log_id) AS log_id,
       first(log_date_time ORDER BY gap, log_date_time) AS request_time,
       count(gap) AS candidates
FROM pairs
GROUP BY transaction_id, cdm_card_num, transaction_amount, transaction_date
