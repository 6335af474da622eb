SELECT *
FROM (
    SELECT 'request_log' AS table_name, 'log_id' AS column_name, log_id AS key_value,
           count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM request_log t GROUP BY ALL
    UNION ALL
    SELECT 'request_log', 'ref_no', ref_no, count(*), count(DISTINCT t)
    FROM request_log t GROUP BY ALL
    UNION ALL
    SELECT 'client_dim', 'ret_wallet_id', ret_wallet_id, count(*), count(DISTINCT t)
    FROM client_dim t GROUP BY ALL
    UNION ALL
    SELECT 'limit_accept_log', 'identificationnumber', identificationnumber,
           count(*), count(DISTINCT t)
    FROM limit_accept_log t GROUP BY ALL
    UNION ALL
    SELECT 'limit_credit_ledger', 'source_txn_id', source_txn_id, count(*), count(DISTINCT t)
    FROM limit_credit_ledger t GROUP BY ALL
    UNION ALL
    SELECT 'bank_statement', 'transaction_id', transaction_id, count(*), count(DISTINCT t)
    FROM bank_statement t GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
