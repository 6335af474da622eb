WITH deposits AS (
    SELECT log_id, min(log_date_time) AS request_time, sum(amount) AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND amount > 0
      AND log_id IS NOT NULL AND log_date_time IS NOT NULL
    GROUP BY log_id
), laid_out AS (
    SELECT *, sum(amount) OVER (ORDER BY request_time, log_id) AS cumulative_amount
    FROM deposits
)
SELECT *, (((cumulative_amount + 250000) * 100)::HUGEINT // 50000000
           - ((cumulative_amount - amount + 250000) * 100)::HUGEINT // 50000000)::BIGINT AS hits
FROM laid_out
WHERE hits > 0
