WITH RECURSIVE deposits AS MATERIALIZED (
    SELECT card_no, log_date_time::DATE AS report_date, log_date_time, amount,
           row_number() OVER (PARTITION BY card_no, report_date ORDER BY log_date_time, amount)
               AS place
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status = 'S' AND amount > 0
      AND card_no IS NOT NULL AND log_date_time IS NOT NULL
), rooms(card_no, report_date, place, room) AS (
    SELECT card_no, report_date, place, 200000::DECIMAL(38, 2) FROM deposits WHERE place = 1
    UNION ALL
    SELECT card_no, report_date, place + 1, if(amount <= room, room - amount, room)
    FROM rooms JOIN deposits USING (card_no, report_date, place)
)
SELECT card_no, report_date,
       count(*) FILTER (amount <= room) AS allowed_count,
       coalesce(sum(amount) FILTER (amount <= room), 0) AS allowed_amount,
       count(*) FILTER (amount > room) AS refused_count,
       coalesce(sum(amount) FILTER (amount > room), 0) AS refused_amount,
       min(log_date_time) FILTER (amount > room) AS first_refused_at
FROM deposits JOIN rooms USING (card_no, report_date, place)
GROUP BY card_no, report_date
