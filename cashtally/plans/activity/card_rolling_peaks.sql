WITH periods AS (
    SELECT card_no, log_date_time AS ending, count(*) OVER last_day AS deposits,
           sum(coalesce(amount, 0)) OVER last_day AS deposited
    FROM request_log
    WHERE processing_status = 'S' AND card_no IS NOT NULL AND log_date_time IS NOT NULL
    WINDOW last_day AS (
        PARTITION BY card_no ORDER BY epoch_us(log_date_time)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )
)
SELECT card_no,
       max(deposits) AS peak_count, first(ending ORDER BY deposits DESC, ending) AS peak_count_at,
       max(deposited) AS peak_amount,
       first(ending ORDER BY deposited DESC, ending) AS peak_amount_at
FROM periods
GROUP BY card_no
