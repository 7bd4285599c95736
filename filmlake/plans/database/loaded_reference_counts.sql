-- uses: loaded_catalog_keys, loaded_insert_lines, loaded_award_candidates, added_categories
WITH keys AS (
    SELECT table_name, column_name, key FROM loaded_catalog_keys
    UNION ALL SELECT 'award_categories', 'event_id', event_id FROM added_categories
    UNION ALL SELECT 'revenue_reports', 'film_id', film_id FROM loaded_insert_lines
    UNION ALL SELECT 'nominations', unnest(['film_id', 'award_id', 'person_id']), unnest([film_id, award_id, person_id])
              FROM loaded_award_candidates WHERE NOT is_duplicate
), declared(table_name, column_name, parent_table) AS (
    SELECT unnest(['details', 'ratings', 'films_genre', 'filmography', 'films_collections', 'nominations', 'revenue_reports']),
           'film_id', 'films'
    UNION ALL VALUES ('filmography', 'person_id', 'persons'), ('nominations', 'person_id', 'persons'), ('films_genre', 'genre_id', 'genres'),
                     ('films_collections', 'collection_id', 'collections'), ('nominations', 'award_id', 'award_categories')
), checked AS (
    SELECT declared.*, child.table_name IS NOT NULL AS is_row, child.key, if(parent.key IS NULL, child.key, NULL) AS missing_key
    FROM declared
    LEFT JOIN keys AS child ON child.table_name = declared.table_name AND child.column_name = declared.column_name
    LEFT JOIN keys AS parent ON parent.table_name = parent_table AND parent.key = child.key
)
SELECT table_name, column_name, parent_table, count(*) FILTER (is_row) AS child_rows, count(*) FILTER (is_row AND key IS NULL) AS null_rows,
       count(missing_key) AS orphan_rows, count(DISTINCT missing_key) AS missing_keys
FROM checked
GROUP BY ALL
