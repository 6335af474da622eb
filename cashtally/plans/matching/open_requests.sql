-- The distinct complete requests that no bank row names.
SELECT DISTINCT log_id, card_no, amount, log_date_time
FROM request_log ANTI JOIN bank_statement ON ref_no = transaction_id
WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL AND card_no IS NOT NULL
  AND amount IS NOT NULL AND log_date_time IS NOT NULL
