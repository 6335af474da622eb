WITH logged AS (
    SELECT log_date_time::DATE AS day, ref_no AS ref, coalesce(sum(amount), 0) AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status IN ('S', 'F') AND log_date_time IS NOT NULL
    GROUP BY ALL
), banked AS (
    SELECT transaction_date::DATE AS day, transaction_id AS ref,
           coalesce(sum(transaction_amount), 0) AS amount
    FROM $counted_deposits
    GROUP BY ALL
), items AS (
    SELECT coalesce(l.day, b.day) AS report_date,
           coalesce(l.amount, 0) - coalesce(b.amount, 0) AS gap,
           CASE WHEN l.ref IS NULL AND b.ref IS NULL THEN 'no_reference'
                WHEN l.amount = b.amount THEN 'matched'
                WHEN l.amount <> b.amount THEN 'amount'
                WHEN l.ref IN (SELECT ref FROM banked) OR b.ref IN (SELECT ref FROM logged)
                    THEN 'timing'
                WHEN b.day IS NULL THEN 'missing_at_bank'
                ELSE 'missing_in_log' END AS cause
    FROM logged l FULL JOIN banked b ON l.day = b.day AND l.ref IS NOT DISTINCT FROM b.ref
)
SELECT report_date, cause, count(*) AS item_count, sum(gap) AS difference
FROM items
GROUP BY ALL
