-- Every statement line below the header, typed, with a reason if it is invalid.
WITH split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS f,
           '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?' AS time_form
    FROM statement_lines
    WHERE line_no <> 1 AND regexp_full_match(file_path, '[^/]*/[^/]*/[^/]*/statement_[^/]*[.]txt')
), typed AS (
    SELECT *, f[1] AS request_id, f[2] AS cdm_card_num, f[3] AS transaction_id,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN try_cast(f[4] AS DECIMAL(18, 2)) END AS transaction_amount,
           CASE WHEN regexp_full_match(f[5], time_form)
                 AND year(try_strptime(f[5][1:19], '%Y-%m-%d %H:%M:%S')) > 0
                THEN try_cast(f[5] AS TIMESTAMP) END AS transaction_date,
           CASE WHEN regexp_full_match(f[6], time_form)
                 AND year(try_strptime(f[6][1:19], '%Y-%m-%d %H:%M:%S')) > 0
                THEN try_cast(f[6] AS TIMESTAMP) END AS fncl_posted_date,
           f[7] AS time_of_deposit
    FROM split
)
SELECT request_id, cdm_card_num, transaction_id, transaction_amount, transaction_date,
       fncl_posted_date, time_of_deposit, file_path, line_no, line_text,
       CASE WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[4] IS NOT NULL AND transaction_amount IS NULL THEN 'transaction_amount'
            WHEN f[5] IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date'
            WHEN f[6] IS NOT NULL AND fncl_posted_date IS NULL THEN 'fncl_posted_date' END AS reason
FROM typed
