SELECT * EXCLUDE (line_no, line_text, reason)
FROM $parsed_lines
WHERE reason IS NULL
  AND starts_with(
      file_path, strftime($run_date, '%Y/%m/%d/statement_') || strftime($run_date - 1, '%Y%m%d')
  )
