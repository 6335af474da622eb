WITH lines AS (
    SELECT *, regexp_full_match(line_text, 'Rows in file[|][0-9]{1,18}') AS is_trailer
    FROM statement_lines
    WHERE regexp_full_match(file_path, '[^/]*/[^/]*/[^/]*/statement_[^/]*[.]txt')
)
SELECT file_path,
       count(*) FILTER (line_no > 1 AND regexp_matches(line_text, '[0-9]') AND NOT is_trailer)
           AS found_rows,
       max(try_cast(split_part(line_text, '|', 2) AS BIGINT)) FILTER (is_trailer) AS declared_rows,
       CASE sign(found_rows - declared_rows)
            WHEN 0 THEN 'complete' WHEN -1 THEN 'short' WHEN 1 THEN 'long'
            ELSE 'no_trailer' END AS outcome
FROM lines
GROUP BY file_path
