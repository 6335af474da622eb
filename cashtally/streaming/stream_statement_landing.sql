SELECT file_path,
       count(line_no) FILTER (reason IS NULL) AS landed_rows,
       count(reason) AS rejected_rows,
       coalesce(sum(transaction_amount) FILTER (reason IS NULL), 0) AS landed_amount,
       max(transaction_date) FILTER (reason IS NULL) AS last_deposit
FROM (SELECT DISTINCT file_path FROM statement_lines)
LEFT JOIN $parsed_lines USING (file_path)
WHERE regexp_full_match(file_path, '[^/]*/[^/]*/[^/]*/statement_[^/]*[.]txt')
GROUP BY file_path
