SELECT file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INTEGER AS record_no,
       text AS record_text
FROM decoded_lines
WHERE NOT is_header AND hex_text <> ''
QUALIFY record_no <= 5
