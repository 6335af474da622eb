SELECT coalesce(ref_no, transaction_id) AS reference, log_id, log_date_time AS request_time,
       amount AS request_amount, transaction_date AS bank_time, transaction_amount AS bank_amount,
       coalesce(amount, 0)::DECIMAL(38, 2) - coalesce(transaction_amount, 0) AS difference,
       CASE WHEN ref_no IS NULL THEN 'bank_only' WHEN transaction_id IS NULL THEN 'request_only'
            ELSE 'matched' END AS outcome
FROM (FROM request_log WHERE agg_id = 'AGG_A' AND ref_no IS NOT NULL AND log_date_time IS NOT NULL)
FULL JOIN (FROM bank_statement WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL)
       ON ref_no = transaction_id
      AND abs(epoch_us(log_date_time) - epoch_us(transaction_date)) <= 3600000000
