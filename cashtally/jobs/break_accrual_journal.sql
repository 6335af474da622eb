WITH logged AS (
    SELECT *, count(*) - 1 AS copies
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time::DATE <= $last_date
    GROUP BY ALL
), gaps AS (
    SELECT log_id, sum(change) AS booked
    FROM $gap_movements
    WHERE day <= $last_date
    GROUP BY ALL
), breaks AS (
    SELECT log_id, min(client_id) AS client_id, booked,
           coalesce(sum(amount::DECIMAL(28, 2) * copies::INTEGER)
                    FILTER (processing_status = 'S'), 0) AS copied,
           booked - copied AS gap
    FROM gaps JOIN logged USING (log_id)
    GROUP BY log_id, booked
), postings AS (
    SELECT log_id, client_id, 'deposit_clearing' AS account, booked AS amount FROM breaks
    UNION ALL
    SELECT log_id, client_id, 'log_suspense', -copied FROM breaks
    UNION ALL
    SELECT log_id, client_id,
           CASE WHEN gap > 0 THEN 'agent_payable' WHEN gap >= -10 THEN 'write_off'
                ELSE 'agent_receivable' END,
           -gap
    FROM breaks
)
SELECT $last_date AS posting_date, log_id, client_id, account,
       greatest(amount, 0) AS debit, greatest(-amount, 0) AS credit
FROM postings
WHERE amount <> 0
