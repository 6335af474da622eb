WITH owned AS (
    SELECT ret_wallet_id AS wallet_id, list(DISTINCT retailer_id) AS owners
    FROM client_dim WHERE retailer_id IS NOT NULL GROUP BY ALL
), deposited AS (
    SELECT log_id, list(DISTINCT client_id) AS depositors
    FROM request_log WHERE client_id IS NOT NULL GROUP BY ALL
)
SELECT log_id, wallet_id, list_min(owners) AS owner_id, list_min(depositors) AS depositor_id,
       count(*) AS credit_rows, coalesce(sum(amount), 0) AS amount
FROM $all_credits JOIN owned USING (wallet_id) JOIN deposited USING (log_id)
WHERE NOT list_has_any(owners, depositors)
GROUP BY ALL
