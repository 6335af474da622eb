WITH deposits AS (
    SELECT client_id, log_date_time::DATE - ($last_date - 34) AS day, sum(amount) AS amount
    FROM request_log
    WHERE processing_status = 'S' AND client_id IS NOT NULL
      AND log_date_time::DATE BETWEEN $last_date - 34 AND $last_date
    GROUP BY 1, 2
), days AS (
    SELECT client_id, day, coalesce(amount, 0) AS deposited,
           avg(coalesce(amount, 0)) OVER same_weekday AS level, avg(day) OVER same_weekday AS middle
    FROM (SELECT DISTINCT client_id, unnest(range(35)) AS day FROM deposits)
    LEFT JOIN deposits USING (client_id, day)
    WINDOW same_weekday AS (PARTITION BY client_id, day % 7)
), trends AS (
    SELECT client_id, regr_slope(deposited - level, day - middle) AS slope,
           sum(deposited) AS history_amount
    FROM days
    GROUP BY ALL
), fits AS (
    SELECT *, level + slope * (day + 35 - middle) AS fitted
    FROM days JOIN trends USING (client_id)
    WHERE day < 7
)
SELECT client_id, $last_date + 1 + day::INTEGER AS forecast_date,
       if(fitted < 0.005, 0, fitted) AS forecast_amount, history_amount
FROM fits
