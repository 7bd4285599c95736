WITH keyed AS (
    SELECT 'films' AS table_name, film_id AS row_key, [fold(original_name), year || '', runtime_min || ''] AS key FROM films
    UNION ALL SELECT 'details', film_id, [imdb_reference] FROM details
    UNION ALL SELECT 'persons', person_id, [fold(name_rus), birthday || ''] FROM persons
    UNION ALL SELECT 'award_categories', event_id, [fold(event_name), fold(event_award_name), fold(category)] FROM award_categories
    UNION ALL SELECT 'nominations', nomination_id, [film_id, year || '', award_id, person_id] FROM nominations
)
SELECT table_name, row_key, min(row_key) OVER same_key AS first_key, count(*) OVER same_key AS group_size
FROM keyed
WHERE list_count(key) = len(key)
WINDOW same_key AS (PARTITION BY table_name, key)
QUALIFY group_size > 1
