WITH requests AS (
    SELECT log_id, min(log_date_time) AS requested
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND log_date_time IS NOT NULL
    GROUP BY ALL
), credits AS (
    SELECT log_id, route, min(credit_time) AS paid
    FROM $all_credits WHERE credit_time IS NOT NULL GROUP BY ALL
), days AS (
    SELECT requested::DATE AS request_date, route, count(*) AS credited,
           list_sort(list(epoch_us(paid) - epoch_us(requested))) AS latencies
    FROM requests JOIN credits USING (log_id)
    GROUP BY ALL
)
SELECT request_date, route, credited,
       latencies[(credited * 50 + 99) // 100] AS p50_us,
       latencies[(credited * 95 + 99) // 100] AS p95_us,
       latencies[(credited * 99 + 99) // 100] AS p99_us,
       latencies[credited] AS max_us
FROM days
