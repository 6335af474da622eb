WITH entries AS (
    SELECT unique_identification_no AS log_id, comments, count(*) AS entries,
           coalesce(sum(amount_transferred), 0) AS amount, min(transfer_date) AS earliest
    FROM wallet_ledger
    WHERE unique_identification_no IS NOT NULL
    GROUP BY ALL
)
SELECT log_id, coalesce(c.entries, 0) AS charge_rows, r.entries AS reversal_rows,
       coalesce(c.amount, 0) AS charged, r.amount AS reversed,
       c.earliest AS first_charge, r.earliest AS first_reversal,
       CASE WHEN c.entries IS NULL THEN 'no_charge' WHEN r.amount > c.amount THEN 'over'
            WHEN r.amount < c.amount THEN 'under' ELSE 'full' END AS outcome
FROM (FROM entries WHERE comments = 'charge-reversed') r
LEFT JOIN (FROM entries WHERE comments = 'charge') c USING (log_id)
