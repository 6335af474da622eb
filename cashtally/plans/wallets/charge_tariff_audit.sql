WITH fees AS (
    SELECT unique_identification_no AS log_id, count(*) FILTER (comments = 'charge') AS charges,
           coalesce(sum(amount_transferred) FILTER (comments = 'charge'), 0) AS charged,
           sum(if(comments = 'charge', amount_transferred, -amount_transferred)) AS net_charge
    FROM wallet_ledger
    WHERE comments IN ('charge', 'charge-reversed') AND log_id IS NOT NULL
    GROUP BY ALL
), deposits AS (
    SELECT log_id, sum(amount) AS amount
    FROM (SELECT DISTINCT log_id, log_date_time, amount FROM request_log
          WHERE agg_id = 'AGG_A' AND processing_status = 'S')
    GROUP BY ALL
)
SELECT log_id, coalesce(amount, 0) AS success_amount,
       if(success_amount > 0, greatest(round(amount * 0.0015, 2), 5), 0)::DECIMAL(38, 2) AS tariff,
       net_charge,
       CASE WHEN net_charge < least(charged, 0) THEN net_charge
            WHEN net_charge < tariff THEN least(charged - tariff, 0)
            ELSE net_charge - tariff END AS overcharge,
       CASE WHEN net_charge < least(charged, 0) THEN 'over_reversed'
            WHEN success_amount <= 0 THEN 'no_deposit'
            WHEN net_charge < tariff THEN if(charged < tariff, 'undercharged', 'partly_waived')
            WHEN charges > 1 THEN 'charged_repeatedly'
            ELSE 'overcharged' END AS finding
FROM fees LEFT JOIN deposits USING (log_id)
WHERE net_charge NOT IN (0, tariff)
