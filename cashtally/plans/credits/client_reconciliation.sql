WITH requests AS (
    SELECT log_id, date_trunc('month', min(log_date_time))::DATE AS report_month,
           min(client_id) AS client_id,
           coalesce(sum(amount) FILTER (processing_status = 'S'), 0) AS deposited
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL AND log_date_time IS NOT NULL
    GROUP BY log_id
), credits AS (
    SELECT log_id, sum(amount) AS credited FROM $all_credits GROUP BY ALL
), clients AS (
    SELECT report_month, client_id, count(*) AS requests, sum(deposited) AS success_amount,
           coalesce(sum(credited), 0) AS credited_amount, success_amount - credited_amount AS gap,
           count(*) FILTER (deposited <> coalesce(credited, 0)) AS broken_requests
    FROM requests LEFT JOIN credits USING (log_id)
    GROUP BY report_month, client_id
)
SELECT *, rank() OVER (PARTITION BY report_month ORDER BY abs(gap) DESC) AS gap_rank
FROM clients
