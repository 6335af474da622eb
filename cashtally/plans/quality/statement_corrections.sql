WITH delivered AS (
    SELECT *, date_trunc('second', transaction_date) AS deposit_second
    FROM $parsed_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY cdm_card_num, deposit_second
        ORDER BY file_path DESC, transaction_id NULLS LAST, transaction_amount NULLS LAST
    ) = 1
)
SELECT d.cdm_card_num, deposit_second, file_path,
       s.transaction_id AS staged_transaction_id, d.transaction_id,
       s.transaction_amount AS staged_amount, d.transaction_amount,
       coalesce(d.transaction_amount, 0)::DECIMAL(38, 2) - coalesce(staged_amount, 0) AS restatement
FROM delivered d
JOIN $counted_deposits s ON s.cdm_card_num IS NOT DISTINCT FROM d.cdm_card_num
                        AND date_trunc('second', s.transaction_date) = deposit_second
WHERE s.transaction_id IS DISTINCT FROM d.transaction_id
   OR s.transaction_amount IS DISTINCT FROM d.transaction_amount
