WITH logged AS (
    SELECT log_date_time::DATE AS report_date, count(*) AS entries,
           sum(amount) FILTER (processing_status IN ('S', 'F')) AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
    GROUP BY ALL
), banked AS (
    SELECT transaction_date::DATE AS report_date, count(*) AS entries,
           sum(transaction_amount) AS amount
    FROM $counted_deposits
    GROUP BY ALL
)
SELECT report_date, coalesce(l.entries, 0) AS request_count, coalesce(l.amount, 0) AS net_amount,
       coalesce(b.entries, 0) AS bank_count, coalesce(b.amount, 0) AS bank_amount,
       net_amount - bank_amount AS diff_bank
FROM logged l FULL JOIN banked b USING (report_date)
