SELECT route, log_id AS txn_id, wallet_id, count(*) AS credit_rows,
       coalesce(sum(amount), 0) AS amount,
       min(credit_time) AS first_credit, max(credit_time) AS last_credit
FROM $all_credits credits
WHERE (route = 'wallet' OR contains(log_id, 'CDM'))
  AND NOT EXISTS (FROM request_log WHERE request_log.log_id = credits.log_id)
GROUP BY ALL
