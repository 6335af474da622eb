WITH requests AS (
    SELECT log_id, ref_no, txn_date, client_id, agg_id, processing_status, processing_desc,
           sum(amount) AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time::DATE BETWEEN $first_date AND $last_date
    GROUP BY ALL
), ledger AS (
    SELECT unique_identification_no AS log_id, retailer_id, transfer_date, trans_type,
           sum(amount_transferred) AS amount
    FROM wallet_ledger JOIN client_dim ON retailer_wallet_id = ret_wallet_id
    WHERE comments = 'recharge' AND transfer_date::DATE BETWEEN $first_date AND $last_date
    GROUP BY ALL
), credits AS (
    SELECT log_id, txn_date_time, agg_id, trans_type, sum(credit.amount) AS amount
    FROM limit_credit_ledger credit JOIN request_log ON source_txn_id = log_id
    WHERE contains(log_id, 'CDM') AND txn_date_time::DATE BETWEEN $first_date AND $last_date
    GROUP BY ALL
), replenishments AS (
    SELECT credits.*, status
    FROM credits JOIN $distinct_accepts accepts USING (log_id)
    WHERE accepts.day BETWEEN $first_date AND $last_date
), bank AS (
    SELECT * FROM $counted_deposits
    WHERE transaction_date::DATE BETWEEN $first_date AND $last_date
)
SELECT r.log_id, b.transaction_id AS bank_transaction_id, r.txn_date, r.client_id,
       p.trans_type AS replenishment_trans_type, r.agg_id, r.processing_status, r.processing_desc,
       p.status AS replenishment_status, p.agg_id AS replenishment_reason,
       b.cdm_card_num AS bank_card_num,
       r.amount AS request_amount,
       coalesce(l.amount, 0) AS ledger_amount,
       coalesce(p.amount, 0) AS replenishment_amount,
       coalesce(b.transaction_amount, 0)::DECIMAL(38, 2) AS bank_amount,
       coalesce(r.amount, 0) - ledger_amount AS diff_ledger,
       coalesce(r.amount, 0) - replenishment_amount AS diff_replenishment,
       coalesce(r.amount, 0) - bank_amount AS diff_bank
FROM requests r
LEFT JOIN bank b ON b.transaction_id = r.ref_no
LEFT JOIN replenishments p ON p.log_id = r.log_id
FULL JOIN ledger l ON l.log_id = r.log_id
