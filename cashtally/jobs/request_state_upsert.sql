SELECT log_id, processing_status, amount, ref_no, agg_id,
       min(log_date_time) OVER (PARTITION BY log_id) AS first_seen, log_date_time AS last_seen
FROM request_log
WHERE log_id IS NOT NULL AND log_date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY log_date_time DESC, processing_status DESC NULLS LAST, amount DESC NULLS LAST,
             ref_no DESC NULLS LAST, agg_id DESC NULLS LAST
) = 1
