WITH requests AS (
    SELECT * FROM request_log WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL
), logged AS (
    SELECT log_id, coalesce(sum(amount) FILTER (processing_status = 'S'), 0) AS success_amount,
           coalesce(sum(amount) FILTER (processing_status IN ('S', 'F')), 0) AS net_amount
    FROM requests
    GROUP BY ALL
), credited AS (
    SELECT log_id, sum(amount) AS amount FROM $all_credits GROUP BY ALL
), banked AS (
    SELECT log_id, sum(transaction_amount) AS amount
    FROM (SELECT DISTINCT log_id, ref_no FROM requests)
    JOIN $counted_deposits ON transaction_id = ref_no
    GROUP BY ALL
)
SELECT log_id, success_amount, net_amount,
       coalesce(credited.amount, 0) AS credited_amount, coalesce(banked.amount, 0) AS bank_amount,
       CASE WHEN credited_amount = success_amount THEN 'matched'
            WHEN credited_amount = 0 THEN 'missing'
            WHEN success_amount = 0 THEN 'unexpected'
            WHEN credited_amount < success_amount THEN 'short'
            ELSE 'over' END AS credit_status,
       CASE WHEN bank_amount = net_amount THEN 'matched'
            WHEN bank_amount = 0 THEN 'missing'
            WHEN net_amount = 0 THEN 'unexpected'
            WHEN bank_amount < net_amount THEN 'short'
            ELSE 'over' END AS bank_status
FROM logged LEFT JOIN credited USING (log_id) LEFT JOIN banked USING (log_id)
