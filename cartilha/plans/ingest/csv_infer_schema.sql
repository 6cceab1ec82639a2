WITH cells AS (
    SELECT table_name, file_path, is_header,
           generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM loadable_lines
),
names AS (
    SELECT table_name, column_no, cell AS column_name
    FROM cells
    WHERE is_header
    QUALIFY file_path = min(file_path) OVER (PARTITION BY table_name)
)
SELECT table_name, column_no, column_name,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count(AS_INTEGER{cell}) THEN 'bigint'
                        WHEN count(AS_DOUBLE{cell}) THEN 'double'
                        ELSE 'string' END AS inferred_type,
       count(cell) AS n_values
FROM names
LEFT JOIN (SELECT * FROM cells WHERE NOT is_header) USING (table_name, column_no)
GROUP BY table_name, column_no, column_name
