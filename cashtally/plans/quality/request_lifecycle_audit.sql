WITH requests AS (
    SELECT log_id, min(log_date_time) AS first_seen, max(log_date_time) AS last_seen,
           count(*) AS log_rows, max(amount) AS amount,
           bool_or(coalesce(processing_status, '') NOT IN ('S', 'F', 'P', 'R')) AS has_unknown,
           min(log_date_time) FILTER (processing_status = 'S') AS succeeded,
           min(log_date_time) FILTER (processing_status = 'F') AS failed,
           min(log_date_time) FILTER (processing_status = 'R') AS reversed,
           max(log_date_time) FILTER (processing_status = 'P') AS pending
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL AND log_date_time::DATE <= $last_date
    GROUP BY ALL
), judged AS (
    SELECT log_id, first_seen, last_seen, log_rows, amount,
           CASE WHEN has_unknown THEN 'unknown_status'
                WHEN reversed IS NOT NULL AND succeeded IS NULL THEN 'reversed_without_success'
                WHEN reversed < succeeded THEN 'reversed_before_success'
                WHEN succeeded IS NOT NULL AND failed IS NOT NULL THEN 'succeeded_and_failed'
                WHEN pending > coalesce(succeeded, failed) THEN 'pending_after_final'
                WHEN coalesce(succeeded, failed) IS NULL AND first_seen < $last_date
                THEN 'stuck_pending' END AS finding
    FROM requests
)
SELECT * FROM judged WHERE finding IS NOT NULL
