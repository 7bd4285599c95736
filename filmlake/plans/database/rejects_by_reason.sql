-- uses: screened_film_lines, added_details, valid_credit_entries, fed_collection_links
-- uses: loaded_insert_lines, valid_update_lines, loaded_award_candidates
WITH rejects(target_table, reason) AS (
    SELECT 'films', CASE WHEN reason IS NULL THEN 'duplicate' WHEN reason LIKE 'missing%' THEN 'missing' ELSE 'invalid' END
    FROM screened_film_lines ANTI JOIN added_films USING (line_id)
    UNION ALL
    SELECT 'details', if(age_rating NOT IN ('0+', '6+', '12+', '16+', '18+') OR length(studio) > 150 OR length(imdb_reference) > 10
                         OR upper(mpaa_rating) NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'NR')
                         OR budget IS NOT NULL AND try_cast(regexp_extract(budget, '^ *([0-9]+) *$', 1) AS BIGINT) IS NULL,
                         'invalid', 'duplicate')
    FROM added_film_lines ANTI JOIN added_details USING (film_id)
    UNION ALL
    SELECT 'persons', if(credit.name_rus IS NULL OR credit.name_eng IS NULL, 'missing', 'invalid')
    FROM (SELECT line_id, unnest(credits) AS credit, generate_subscripts(credits, 1) AS entry_no FROM added_film_lines)
    ANTI JOIN valid_credit_entries USING (line_id, entry_no)
    UNION ALL
    SELECT 'films_collections', 'orphan' FROM fed_collection_links WHERE NOT has_film
    UNION ALL
    SELECT 'ratings', 'invalid'
    FROM (UNPIVOT (SELECT DISTINCT line_id, imdb, rotten_tomatoes, metacritic FROM film_feed) ON imdb, rotten_tomatoes, metacritic)
    WHERE (try_cast(regexp_extract(value, if(name = 'imdb', '^ *([0-9]+(\.[0-9]+)?) *$', '^ *([0-9]+) *$'), 1) AS DECIMAL(38, 30))
           <= if(name = 'imdb', 10, 100)) IS NOT TRUE
    UNION ALL
    SELECT 'revenue_reports',
           CASE WHEN film_id IS NULL OR country IS NULL OR gross_profit IS NULL OR gross_up_to_date IS NULL THEN 'missing'
                WHEN least(gross_profit, gross_up_to_date, week, days_in_theaters, screens) < 0 OR year NOT BETWEEN 1901 AND 2155
                     OR greatest(week, days_in_theaters) > 65535 OR screens > 4294967295
                     OR greatest(length(country), length(city)) > 100 OR length(date_comment) > 255 THEN 'invalid'
                WHEN film_id NOT IN (SELECT film_id FROM films UNION ALL SELECT film_id FROM added_films) THEN 'orphan'
                ELSE 'duplicate' END
    FROM completed_insert_lines ANTI JOIN loaded_insert_lines USING (line_id)
    UNION ALL
    SELECT 'revenue_reports',
           CASE WHEN list_count([id, year, week, gross_profit, gross_up_to_date]) < 5 THEN 'missing'
                WHEN least(gross_profit, gross_up_to_date, week, screens) < 0 OR year NOT BETWEEN 1901 AND 2155 OR week > 65535
                THEN 'invalid' ELSE 'orphan' END
    FROM (SELECT DISTINCT * FROM revenue_feed WHERE op = 'update') ANTI JOIN valid_update_lines USING (line_id)
    UNION ALL
    SELECT if(event_name IS NULL, 'award_categories', 'nominations'), 'missing'
    FROM awards WHERE award_name IS NOT NULL AND (event_name IS NULL OR year IS NULL)
    UNION ALL
    SELECT 'nominations', 'duplicate' FROM loaded_award_candidates WHERE is_duplicate
)
SELECT target_table, reason, count(*) AS row_count FROM rejects GROUP BY ALL
