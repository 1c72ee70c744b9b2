-- Files that only versions refer to which a higher version replaced by 2026-01-25.
WITH obsolete AS (
  SELECT *, EXISTS (SELECT 1 FROM table_files h
                    WHERE h.landing_folder = t.landing_folder AND h.table_name = t.table_name AND h.version > t.version
                      AND h.written_at <= TIMESTAMP '2026-01-25 00:00:00') AS is_obsolete
  FROM table_files t
)
SELECT landing_folder, table_name, file_id, MAX(version) AS last_version, MAX(bytes) AS bytes
FROM obsolete GROUP BY landing_folder, table_name, file_id HAVING bool_and(is_obsolete)
