WITH deposits AS (
    SELECT log_id, min(client_id) AS client_id, min(log_date_time)::DATE AS day,
           coalesce(sum(amount), 0) AS deposited
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND log_id IS NOT NULL
      AND log_date_time::DATE <= $last_date
    GROUP BY log_id
), credits AS (
    SELECT log_id, sum(amount) AS credited
    FROM $all_credits
    WHERE credit_time::DATE <= $last_date
    GROUP BY ALL
), aged AS (
    SELECT *, deposited - coalesce(credited, 0) AS shortfall, $last_date - day AS days_old
    FROM deposits LEFT JOIN credits USING (log_id)
)
SELECT client_id,
       CASE WHEN days_old > 30 THEN '31+' WHEN days_old > 7 THEN '8-30'
            WHEN days_old > 1 THEN '2-7' ELSE '0-1' END AS age_band,
       count(*) AS open_deposits, sum(shortfall) AS open_amount, min(day) AS oldest_date
FROM aged
WHERE shortfall > 0
GROUP BY ALL
