SELECT file_path, line_no, line_text, reason FROM $parsed_lines WHERE reason IS NOT NULL
