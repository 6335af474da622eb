WITH logged AS (
    SELECT ref_no AS reference, count(*) AS entries, sum(amount) AS amount,
           list(DISTINCT card_no) FILTER (card_no IS NOT NULL) AS cards
    FROM request_log
    WHERE agg_id = 'AGG_A' AND processing_status IN ('S', 'F') AND ref_no IS NOT NULL
    GROUP BY ALL
), banked AS (
    SELECT transaction_id AS reference, count(*) AS entries, sum(transaction_amount) AS amount,
           list(DISTINCT cdm_card_num) FILTER (cdm_card_num IS NOT NULL) AS cards
    FROM $counted_deposits
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT reference, coalesce(l.entries, 0) AS request_rows, coalesce(b.entries, 0) AS bank_rows,
       coalesce(l.amount, 0) AS request_amount, coalesce(b.amount, 0) AS bank_amount,
       request_amount - bank_amount AS difference,
       CASE WHEN request_rows = 0 THEN 'missing_in_log' WHEN bank_rows = 0 THEN 'missing_at_bank'
            WHEN difference <> 0 THEN 'amount_differs'
            WHEN list_has_any(l.cards, b.cards) THEN 'matched'
            ELSE 'card_differs' END AS outcome
FROM logged l FULL JOIN banked b USING (reference)
