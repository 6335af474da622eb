WITH requests AS (
    SELECT *, date_trunc('month', log_date_time)::DATE AS report_month,
           log_date_time::DATE AS report_date, coalesce(processing_status, '') AS status
    FROM request_log
    WHERE log_date_time IS NOT NULL
)
SELECT CASE grouping(agg_id, report_month, report_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'aggregator' ELSE 'all' END AS grain,
       agg_id, report_month, report_date, count(*) AS request_count,
       coalesce(sum(amount) FILTER (status = 'S'), 0) AS success_amount,
       coalesce(sum(amount) FILTER (status = 'F'), 0) AS failed_amount,
       coalesce(sum(amount) FILTER (status NOT IN ('S', 'F')), 0) AS other_amount,
       count(DISTINCT card_no) AS active_cards
FROM requests
GROUP BY ROLLUP (agg_id, report_month, report_date)
HAVING count(*) > 0
