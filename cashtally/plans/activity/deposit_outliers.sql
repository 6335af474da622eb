WITH requests AS (
    SELECT log_id, card_no, amount FROM request_log WHERE card_no IS NOT NULL AND amount IS NOT NULL
), distances AS (
    SELECT *, amount::DECIMAL(38, 2) - median_amount AS distance
    FROM requests JOIN (
        SELECT card_no, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
        FROM requests GROUP BY card_no HAVING count(*) >= 10
    ) USING (card_no)
)
SELECT log_id, card_no, amount, median_amount, deviation,
       distance::DOUBLE / deviation::DOUBLE AS score
FROM distances JOIN (
    SELECT card_no, list_sort(list(abs(distance)))[(count(*) + 1) // 2] AS deviation
    FROM distances GROUP BY card_no
) USING (card_no)
WHERE deviation > 0 AND abs(distance) > 10 * deviation
