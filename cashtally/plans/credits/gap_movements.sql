-- The dated rows that move a request's gap, with the day on which the request was first logged.
SELECT log_id, moment::DATE AS day, coalesce(amount, 0) AS change, logged_on
FROM (
    SELECT log_id, log_date_time AS moment, amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S'
    UNION ALL
    SELECT log_id, credit_time, -amount FROM $all_credits
)
JOIN (
    SELECT log_id, min(log_date_time)::DATE AS logged_on
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
    GROUP BY ALL
) USING (log_id)
WHERE moment IS NOT NULL
