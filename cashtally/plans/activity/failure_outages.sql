WITH requests AS (
    SELECT *, date_trunc('hour', log_date_time) AS hour_start, processing_status = 'F' AS failed
    FROM request_log
), bad_hours AS (
    SELECT agg_id, hour_start,
           hour_start
               - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY agg_id ORDER BY hour_start)
               AS outage
    FROM requests
    GROUP BY agg_id, hour_start
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (failed) >= count(*)
), affected AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY agg_id, outage, processing_desc) AS alike
    FROM requests JOIN bad_hours USING (agg_id, hour_start)
)
SELECT agg_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS request_count, count(*) FILTER (failed) AS failed_count,
       coalesce(sum(amount) FILTER (failed), 0) AS failed_amount,
       first(processing_desc ORDER BY alike DESC, processing_desc)
           FILTER (failed AND processing_desc IS NOT NULL) AS top_reason
FROM affected
GROUP BY agg_id, outage
