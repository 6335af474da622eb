WITH cells AS (
    SELECT 'request_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM request_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wallet_ledger', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wallet_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'client_dim', * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_dim)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'limit_accept_log', * FROM (SELECT COLUMNS(*)::VARCHAR FROM limit_accept_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'limit_credit_ledger', * FROM (SELECT COLUMNS(*)::VARCHAR FROM limit_credit_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_statement', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_statement)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('request_log', 'wallet_ledger', 'client_dim', 'limit_accept_log',
                         'limit_credit_ledger', 'bank_statement')
)
SELECT declared.table_name, declared.column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND NOT regexp_full_match(cell, ' *'))
           AS padded_count,
       count(DISTINCT cell) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
