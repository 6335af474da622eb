WITH decided AS (
    SELECT identificationnumber AS txn_id, count(*) FILTER (status = 'Accept') AS granted,
           count(*) AS decisions
    FROM (SELECT DISTINCT * FROM limit_accept_log)
    GROUP BY ALL
), paid AS (
    SELECT source_txn_id AS txn_id, count(*) AS payments, sum(amount) AS amount
    FROM limit_credit_ledger
    GROUP BY ALL
)
SELECT txn_id, coalesce(granted, 0) AS accepts,
       coalesce(decisions - granted, 0) AS other_decisions,
       coalesce(payments, 0) AS credit_rows, coalesce(amount, 0) AS credit_amount,
       CASE WHEN accepts = 1 AND credit_rows > 0 THEN 'paid'
            WHEN accepts > 1 AND credit_rows > 0 THEN 'paid_after_repeated_accept'
            WHEN accepts > 0 THEN 'accepted_unpaid'
            WHEN credit_rows > 0 THEN 'paid_unaccepted'
            ELSE 'not_accepted' END AS outcome
FROM decided FULL JOIN paid USING (txn_id)
WHERE contains(txn_id, 'CDM')
