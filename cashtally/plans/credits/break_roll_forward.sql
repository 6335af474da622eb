WITH movements AS $gap_movements, calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM movements
), gaps AS (
    SELECT report_date, log_id, sum(change) AS today,
           coalesce(sum(change) FILTER (day < report_date), 0) AS yesterday
    FROM calendar JOIN movements ON day <= report_date
    GROUP BY report_date, log_id
)
SELECT report_date,
       count(*) FILTER (yesterday <> 0) AS opening,
       count(*) FILTER (yesterday = 0 AND today <> 0) AS opened,
       count(*) FILTER (yesterday <> 0 AND today = 0) AS cleared,
       count(*) FILTER (today <> 0) AS closing,
       sum(today) AS closing_gap
FROM gaps
GROUP BY ALL
