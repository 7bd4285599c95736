-- uses: film_general_info
SELECT * FROM film_general_info
WHERE list_bool_or([regexp_matches(fold(field), '(?s)dr.m.*, .*e')
                    FOR field IN [title, original_title, CAST(year AS VARCHAR), country, genres, directors, duration]])
