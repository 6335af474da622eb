WITH requests AS (
    SELECT * FROM request_log
    WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL AND log_date_time IS NOT NULL
), counterparts AS (
    SELECT log_id, route AS counterpart, min(credit_time) AS counterpart_time
    FROM $all_credits GROUP BY ALL
    UNION ALL
    SELECT log_id, 'bank', min(transaction_date)
    FROM requests JOIN bank_statement ON transaction_id = ref_no GROUP BY ALL
)
SELECT log_id, counterpart, request_time, counterpart_time,
       (counterpart_time::DATE - request_time::DATE)::INTEGER AS days_apart,
       abs(epoch_us(counterpart_time) - epoch_us(request_time)) <= 3600000000 AS near_midnight
FROM (SELECT log_id, min(log_date_time) AS request_time FROM requests GROUP BY ALL)
JOIN counterparts USING (log_id)
WHERE days_apart <> 0
