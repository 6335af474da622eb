WITH deposits AS (
    SELECT *, log_date_time::DATE AS report_date,
           sum(amount) OVER (PARTITION BY client_id, log_date_time::DATE, card_no, agg_id) AS used
    FROM request_log
    WHERE processing_status = 'S' AND amount > 0 AND log_date_time IS NOT NULL
      AND client_id IS NOT NULL AND card_no IS NOT NULL AND agg_id IS NOT NULL
)
SELECT client_id, report_date, count(DISTINCT (card_no, agg_id)) AS channels,
       count(*) AS deposits, sum(deposits.amount) AS amount, max(used) AS max_channel_amount
FROM deposits
GROUP BY client_id, report_date
HAVING sum(deposits.amount) > 200000 AND max(used) <= 200000
