WITH waits AS (
    SELECT identificationnumber, min(txn_date_time) AS asked_at,
           min(accept_date_time) FILTER (status IN ('Accept', 'Reject')) AS logged_at,
           if(logged_at < asked_at, asked_at, logged_at) AS decided_at,
           coalesce(decided_at,
                    min(txn_date_time) FILTER (status IN ('Accept', 'Reject'))) AS left_at
    FROM limit_accept_log
    WHERE contains(identificationnumber, 'CDM') AND txn_date_time IS NOT NULL
    GROUP BY identificationnumber
), calendar AS (
    SELECT unnest(generate_series(
               min(asked_at)::DATE, max(coalesce(left_at, asked_at))::DATE, INTERVAL 1 DAY
           ))::DATE AS report_date
    FROM waits
)
SELECT report_date,
       count(*) FILTER (asked_at::DATE = report_date) AS asked,
       count(*) FILTER (decided_at::DATE = report_date) AS decided,
       count(*) FILTER (decided_at::DATE = report_date
                        AND decided_at > asked_at + INTERVAL 30 MINUTE) AS decided_late,
       count(*) FILTER (decided_at IS NULL AND left_at::DATE = report_date) AS decided_untimed,
       count(*) FILTER (left_at IS NULL OR left_at::DATE > report_date) AS waiting
FROM calendar JOIN waits ON asked_at::DATE <= report_date
GROUP BY report_date
