SELECT file_path, split_part(file_path, '/', 1) AS folder,
       split_part(file_path, '/', 2) AS file_name,
       sum(octet_length(line_bytes) + 1)::BIGINT AS size_bytes,
       count(*) FILTER (place > 1 AND hex(line_bytes) NOT IN ('', '0D')) AS n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
      FROM landing_lines)
WHERE regexp_full_match(file_path, '[^/]*/[^/]*\.csv')
GROUP BY file_path
