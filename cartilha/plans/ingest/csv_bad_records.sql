SELECT file_path, line_no, table_name, reason, n_expected,
       if(reason = 'field_count', len(fields), NULL)::INTEGER AS n_found
FROM split_lines
WHERE reason IS NOT NULL
