-- The statement files whose path names two real dates.
SELECT DISTINCT file_path,
       try_strptime(file_path[22:29], '%Y%m%d')::DATE AS business_date,
       try_strptime(file_path[1:10], '%Y/%m/%d')::DATE AS delivery_date
FROM statement_lines
WHERE regexp_full_match(file_path, '[0-9]{4}/[0-9]{2}/[0-9]{2}/statement_[0-9]{8}[^/]*[.]txt')
  AND year(business_date) > 0 AND year(delivery_date) > 0
