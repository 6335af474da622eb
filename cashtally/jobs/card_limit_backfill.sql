WITH requests AS (
    SELECT *, log_date_time::DATE AS report_date FROM request_log
), extremes AS (
    SELECT agg_id, report_date, min(smallest) AS min_amount, max(largest) AS max_amount,
           max(deposits) AS max_card_count, max(deposited) AS max_card_amount
    FROM (
        SELECT agg_id, report_date, card_no, min(amount) AS smallest, max(amount) AS largest,
               count(*) AS deposits, sum(amount) AS deposited
        FROM requests GROUP BY ALL
    )
    GROUP BY ALL
), holders AS (
    SELECT agg_id, report_date, amount, min(log_id) AS log_id
    FROM requests WHERE processing_status = 'S' GROUP BY ALL
)
SELECT agg_id, report_date, low.log_id AS min_log_id, min_amount,
       high.log_id AS max_log_id, max_amount, max_card_count, max_card_amount
FROM extremes
JOIN holders low USING (agg_id, report_date)
JOIN holders high USING (agg_id, report_date)
WHERE low.amount = min_amount AND high.amount = max_amount
