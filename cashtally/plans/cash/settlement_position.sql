WITH logged AS (
    SELECT log_date_time::DATE AS report_date, sum(amount) AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status IN ('S', 'F') AND log_date_time IS NOT NULL
    GROUP BY ALL
), banked AS (
    SELECT transaction_date::DATE AS report_date, sum(transaction_amount) AS amount
    FROM $counted_deposits
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
           AS report_date
    FROM (FROM logged UNION ALL FROM banked)
)
SELECT report_date,
       coalesce(logged.amount, 0) AS net_amount,
       coalesce(banked.amount, 0) AS bank_amount,
       net_amount - bank_amount AS diff_bank,
       sum(diff_bank) OVER (ORDER BY report_date) AS running_diff,
       sum(diff_bank) OVER (PARTITION BY date_trunc('month', report_date) ORDER BY report_date)
           AS month_to_date_diff
FROM calendar LEFT JOIN logged USING (report_date) LEFT JOIN banked USING (report_date)
