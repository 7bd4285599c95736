WITH film_fates AS (
    SELECT film_id, if(film_id > min(film_id) OVER (PARTITION BY fold(original_name), year, runtime_min), 'duplicate', 'kept') AS film
    FROM films
), person_fates AS (
    SELECT person_id,
           if(birthday IS NOT NULL AND person_id > min(person_id) OVER (PARTITION BY fold(name_rus), birthday), 'duplicate', 'kept') AS person
    FROM persons
), category_fates AS (
    SELECT event_id, if(event_award_name IS NOT NULL AND event_id > min(event_id) OVER same_names, 'duplicate', 'kept') AS award
    FROM award_categories
    WINDOW same_names AS (PARTITION BY fold(event_name), fold(event_award_name), fold(category))
), children(table_name, row_key, parents, natural_key) AS (
    SELECT 'details', film_id, [film], imdb_reference FROM details LEFT JOIN film_fates USING (film_id)
    UNION ALL SELECT 'films_genre', film_id, [film, if(genre_id IN (SELECT id FROM genres), 'kept', NULL)], NULL
              FROM films_genre LEFT JOIN film_fates USING (film_id)
    UNION ALL SELECT 'filmography', id || '', [film, person], NULL
              FROM filmography LEFT JOIN film_fates USING (film_id) LEFT JOIN person_fates USING (person_id)
    UNION ALL SELECT 'revenue_reports', id || '', [film], NULL FROM revenue_reports LEFT JOIN film_fates USING (film_id)
    UNION ALL SELECT 'nominations', nomination_id, [film, award, if(person_id IS NULL, 'kept', person)],
                     film_id || '|' || year || '|' || award_id || '|' || person_id
              FROM nominations LEFT JOIN film_fates USING (film_id) LEFT JOIN person_fates USING (person_id)
              LEFT JOIN category_fates ON event_id = award_id
), faulted AS (
    SELECT *, CASE WHEN list_count(parents) < len(parents) THEN 'orphan'
                   WHEN list_contains(parents, 'duplicate') THEN 'parent_refused' END AS fault
    FROM children
), fates(table_name, row_key, reason) AS (
    SELECT 'films', * FROM film_fates
    UNION ALL SELECT 'persons', * FROM person_fates
    UNION ALL SELECT 'award_categories', * FROM category_fates
    UNION ALL SELECT table_name, row_key,
                     coalesce(fault, if(natural_key IS NOT NULL AND row_key > min(row_key) OVER same_key, 'duplicate', 'kept'))
              FROM faulted WINDOW same_key AS (PARTITION BY table_name, natural_key, fault)
)
SELECT table_name, row_key, reason, count(*) AS row_count FROM fates WHERE reason <> 'kept' GROUP BY ALL
