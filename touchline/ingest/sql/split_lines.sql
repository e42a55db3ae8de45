SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
            THEN [if(token ^@ '"', replace(token[2:-2], '""', '"'), token) FOR token IN
                  regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)]
       END AS fields
FROM landing_lines
WHERE line_text != ''
