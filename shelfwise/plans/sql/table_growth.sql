-- Versions, files and bytes per stored table; each file counts once.
SELECT landing_folder, table_name,
       (SELECT COUNT(DISTINCT version) FROM table_files v
        WHERE v.landing_folder = f.landing_folder AND v.table_name = f.table_name) AS versions,
       COUNT(*) AS files, CAST(SUM(COALESCE(bytes, 0)) AS BIGINT) AS bytes
FROM (SELECT landing_folder, table_name, file_id, MAX(bytes) AS bytes FROM table_files GROUP BY ALL) f
GROUP BY landing_folder, table_name
