-- The headers and records of the known sources as fields, with each record's fault.
WITH lines AS (
    SELECT *, split_part(file_path, '/', 1) AS table_name,
           if(is_sheet, regexp_extract_all(text || ',', '("(?:[^"]|"")*"?[^,]*|[^,]*),', 1),
                        regexp_extract_all(text || ';', '("(?:[^"]|"")*"?[^;]*|[^;]*);', 1)) AS raw
    FROM decoded_lines
    WHERE (is_header OR hex_text <> '')
      AND regexp_full_match(file_path, '(metas_(municipios|ufs)(_variaveis)?'
          || '|aeeb_ts_(aluno|estado|item|municipio)|censo_(escola|suplemento_tecnico))/[^/]*')
)
SELECT table_name, file_path, line_no, is_header,
       [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields,
       arg_min(len(raw), line_no) OVER (PARTITION BY file_path)::INTEGER AS n_expected,
       CASE WHEN is_header THEN NULL
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN regexp_full_match(raw[-1], '"([^"]|"")*') THEN 'open_quote'
            WHEN len(raw) <> n_expected THEN 'field_count' END AS reason
FROM lines
