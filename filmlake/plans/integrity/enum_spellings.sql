WITH cells AS (
    SELECT 'film_feed' AS table_name, 'age_rating' AS column_name, age_rating AS raw_value,
           ['0+', '6+', '12+', '16+', '18+'] AS declared FROM film_feed
    UNION ALL SELECT 'film_feed', 'mpaa_rating', mpaa_rating, ['G', 'PG', 'PG-13', 'R', 'NC-17', 'NR'] FROM film_feed
    UNION ALL SELECT 'nominations', 'award_result', award_result, ['Nominee', 'Winner'] FROM nominations
    UNION ALL SELECT 'awards', unnest(['is_winner', 'is_primary', 'is_secondary', 'is_person', 'is_title', 'is_company']),
                     unnest([is_winner, is_primary, is_secondary, is_person, is_title, is_company]), ['True', 'False'] FROM awards
)
SELECT table_name, column_name, raw_value,
       [spelling FOR spelling IN declared IF lower(spelling) = lower(raw_value)][1] AS stored_as, row_count
FROM (SELECT *, count(*) AS row_count FROM cells WHERE raw_value IS NOT NULL GROUP BY ALL)
