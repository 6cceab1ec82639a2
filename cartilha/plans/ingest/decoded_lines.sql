-- Every line of a CSV file as text; null where its bytes are invalid.
SELECT *,
       CASE WHEN is_sheet THEN try(decode(unhex(hex_text)))
            ELSE array_to_string(
                [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex_text, '..')], '')
       END AS text
FROM (SELECT file_path, line_no, starts_with(file_path, 'metas_') AS is_sheet,
             line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
             regexp_replace(hex(line_bytes), if(is_header, '^EFBBBF|0D$', '0D$'), '', 'g')
                 AS hex_text
      FROM landing_lines
      WHERE ends_with(file_path, '.csv'))
