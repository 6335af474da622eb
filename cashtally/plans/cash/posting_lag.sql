WITH lags AS (
    SELECT transaction_date::DATE AS deposit_date,
           (fncl_posted_date::DATE - transaction_date::DATE)::INTEGER AS lag_days,
           count(*) AS deposits, coalesce(sum(transaction_amount), 0) AS amount
    FROM $statement_dedupe
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY deposit_date ORDER BY lag_days NULLS LAST)
          AS cumulative_amount
FROM lags
