-- The lines of the sources that have no bad record.
SELECT * FROM split_lines QUALIFY count(reason) OVER (PARTITION BY table_name) = 0
