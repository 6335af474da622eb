WITH dues AS (
    SELECT card_no, log_date_time AS due_time, sum(amount) AS due_amount,
           sum(sum(amount)) OVER (PARTITION BY card_no ORDER BY log_date_time) AS owed
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND amount > 0
      AND card_no IS NOT NULL AND log_date_time IS NOT NULL
    GROUP BY card_no, log_date_time
), cash AS (
    SELECT cdm_card_num AS card_no, transaction_date,
           sum(transaction_amount) OVER (PARTITION BY cdm_card_num ORDER BY transaction_date)
               AS paid
    FROM $counted_deposits
    WHERE transaction_amount > 0
)
SELECT card_no, due_time, due_amount,
       greatest(0, least(due_amount, coalesce(max(paid), 0) - (owed - due_amount)))
           AS funded_amount,
       min(transaction_date) FILTER (paid >= owed) AS funded_at
FROM dues LEFT JOIN cash USING (card_no)
GROUP BY card_no, due_time, due_amount, owed
