-- uses: loaded_catalog_keys
WITH ranked AS (
    SELECT parent_table, key, row_number() OVER (PARTITION BY parent_table ORDER BY name, key) AS by_name,
           row_number() OVER (PARTITION BY parent_table ORDER BY key) AS by_key
    FROM loaded_catalog_keys WHERE table_name = parent_table
)
SELECT table_name, column_name, coalesce(taken.key, used.key) AS new_key, used.key AS old_key, count(*) AS row_count
FROM loaded_catalog_keys AS used
LEFT JOIN ranked AS own ON own.parent_table = used.parent_table AND own.key = used.key
LEFT JOIN ranked AS taken ON taken.parent_table = own.parent_table AND taken.by_key = own.by_name
WHERE used.key IS NOT NULL AND used.parent_table <> 'genres'
GROUP BY ALL
