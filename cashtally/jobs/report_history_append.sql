SELECT log_date_time::DATE AS report_date, sum(amount) AS amount, agg_id, processing_status,
       processing_desc
FROM request_log
WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
GROUP BY ALL
