WITH totals AS (
    SELECT card_no, log_date_time::DATE AS report_date, log_date_time,
           sum(amount) OVER (PARTITION BY card_no, report_date ORDER BY log_date_time) AS so_far,
           sum(amount) OVER (PARTITION BY card_no, report_date) AS day_total
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND amount > 0
      AND card_no IS NOT NULL AND log_date_time IS NOT NULL
)
SELECT card_no, report_date, min(log_date_time) AS crossed_at,
       arg_min(so_far, log_date_time) AS total_at_crossing, day_total
FROM totals
WHERE so_far > 200000
GROUP BY ALL
