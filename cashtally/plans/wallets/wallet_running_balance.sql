WITH moments AS (
    SELECT retailer_wallet_id AS wallet_id, transfer_date, count(*) AS entries,
           coalesce(sum(amount_transferred) FILTER (trans_type = 'CR'), 0)
           - coalesce(sum(amount_transferred) FILTER (trans_type = 'DR'), 0) AS movement
    FROM wallet_ledger
    WHERE retailer_wallet_id IS NOT NULL AND transfer_date IS NOT NULL
      AND trans_type IN ('CR', 'DR')
    GROUP BY ALL
), balances AS (
    SELECT *, sum(movement) OVER (PARTITION BY wallet_id ORDER BY transfer_date) AS balance
    FROM moments
)
SELECT *, min(balance) OVER (PARTITION BY wallet_id ORDER BY transfer_date) AS lowest_balance
FROM balances
