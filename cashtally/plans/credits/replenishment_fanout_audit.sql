WITH credits AS (
    SELECT txn_date_time::DATE AS report_date, coalesce(amount, 0)::DECIMAL(38, 2) AS amount,
           (SELECT count(*) FROM $distinct_accepts a
            WHERE a.log_id = c.source_txn_id AND a.day = c.txn_date_time::DATE)
           * (SELECT count(*) FROM request_log r WHERE r.log_id = c.source_txn_id) AS weight
    FROM limit_credit_ledger c
    WHERE txn_date_time IS NOT NULL AND contains(source_txn_id, 'CDM')
)
SELECT report_date, count(*) AS credit_rows, sum(amount) AS ledger_amount,
       coalesce(sum(amount) FILTER (weight = 0), 0) AS unmatched_amount,
       sum(amount * weight) AS tracked_amount,
       count(*) FILTER (weight > 1) AS inflated_rows,
       tracked_amount - ledger_amount + unmatched_amount AS inflation
FROM credits
GROUP BY report_date
