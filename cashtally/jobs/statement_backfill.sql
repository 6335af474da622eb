SELECT * EXCLUDE (line_no, line_text, reason)
FROM $parsed_lines JOIN $statement_files USING (file_path)
WHERE reason IS NULL
