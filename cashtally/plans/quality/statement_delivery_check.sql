WITH lines AS (
    SELECT *, delivery_date = business_date + 1 AS on_time
    FROM statement_lines JOIN $statement_files USING (file_path)
), calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
           AS business_date
    FROM lines
)
SELECT business_date,
       count(DISTINCT file_path) FILTER (on_time) AS on_time_files,
       count(DISTINCT file_path) FILTER (NOT on_time) AS other_files,
       count(*) FILTER (on_time AND line_no > 1) AS on_time_lines,
       count(*) FILTER (NOT on_time AND line_no > 1) AS other_lines,
       min(delivery_date) AS first_delivery,
       CASE WHEN on_time_files > 0 THEN 'on_time'
            WHEN other_files > 0 THEN 'off_schedule'
            ELSE 'missing' END AS outcome
FROM calendar LEFT JOIN lines USING (business_date)
GROUP BY business_date
