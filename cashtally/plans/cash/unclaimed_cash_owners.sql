SELECT transaction_id, cdm_card_num, transaction_amount, transaction_date,
       first(client_id ORDER BY log_date_time DESC, client_id) AS client_id,
       max(log_date_time) AS last_used
FROM (
    SELECT * FROM $counted_deposits deposits
    ANTI JOIN request_log ON ref_no = transaction_id
) unclaimed
LEFT JOIN (SELECT * FROM request_log WHERE client_id IS NOT NULL) uses
       ON card_no = cdm_card_num AND log_date_time <= transaction_date
GROUP BY transaction_id, cdm_card_num, transaction_amount, transaction_date
