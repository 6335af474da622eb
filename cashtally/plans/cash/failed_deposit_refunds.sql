WITH requests AS (
    SELECT * FROM request_log WHERE agg_id = 'AGG_A' AND ref_no NOT IN ('', 'NA')
), failed AS (
    SELECT ref_no, min(client_id) AS client_id
    FROM requests
    GROUP BY ref_no
    HAVING count(*) FILTER (processing_status = 'F') > 0
       AND count(*) FILTER (processing_status = 'S') = 0
), cash AS (
    SELECT transaction_id AS ref_no, coalesce(sum(transaction_amount), 0) AS bank_amount
    FROM $counted_deposits
    GROUP BY ALL
), credited AS (
    SELECT ref_no, sum(amount) AS amount
    FROM (SELECT DISTINCT ref_no, log_id FROM requests) JOIN $all_credits USING (log_id)
    GROUP BY ALL
)
SELECT ref_no, client_id, bank_amount, coalesce(amount, 0) AS credited_amount,
       bank_amount - credited_amount AS refund_due
FROM failed JOIN cash USING (ref_no) LEFT JOIN credited USING (ref_no)
WHERE refund_due > 0
