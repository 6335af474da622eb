WITH paused AS (
    SELECT *, epoch_us(log_date_time) - lag(epoch_us(log_date_time))
                  OVER (PARTITION BY card_no, amount ORDER BY log_date_time) AS pause
    FROM request_log
    WHERE log_id IS NOT NULL AND card_no IS NOT NULL AND amount IS NOT NULL
      AND log_date_time IS NOT NULL
), chained AS (
    SELECT *, count(*) FILTER (pause > 900000000)
                  OVER (PARTITION BY card_no, amount ORDER BY log_date_time) AS chain_no
    FROM paused
)
SELECT card_no, amount, min(log_date_time) AS started_at, max(log_date_time) AS ended_at,
       count(DISTINCT log_id) AS attempts,
       count(DISTINCT log_id) FILTER (processing_status = 'F') AS failures,
       count(DISTINCT log_id) FILTER (processing_status = 'S') AS successes,
       CASE successes WHEN 0 THEN 'abandoned' WHEN 1 THEN 'recovered'
            ELSE 'multiple_successes' END AS outcome
FROM chained
GROUP BY card_no, amount, chain_no
HAVING attempts >= 2 AND failures >= 1
