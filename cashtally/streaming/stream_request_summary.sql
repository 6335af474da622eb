SELECT date_trunc('hour', log_date_time) AS hour_start, agg_id, processing_status,
       count(*) AS request_count, sum(r.amount) AS amount, max(r.amount) AS max_amount
FROM request_log r
WHERE log_date_time IS NOT NULL
GROUP BY ALL
