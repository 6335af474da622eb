WITH requests AS (
    SELECT log_id, min(client_id) AS client_id,
           count(*) FILTER (processing_status = 'R') AS reversal_rows,
           coalesce(sum(amount) FILTER (processing_status = 'S'), 0) AS success_amount,
           coalesce(sum(abs(amount)) FILTER (processing_status = 'R'), 0) AS reversed_amount
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL
    GROUP BY ALL
), credits AS (
    SELECT log_id, sum(amount) AS amount FROM $all_credits GROUP BY ALL
)
SELECT requests.*, coalesce(amount, 0) AS credited_amount,
       greatest(credited_amount - greatest(success_amount - reversed_amount, 0), 0) AS clawback
FROM requests LEFT JOIN credits USING (log_id)
WHERE reversal_rows > 0
