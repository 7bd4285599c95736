-- uses: film_general_info
SELECT *
FROM (SELECT unnest(['k', '2021', '95 МИН', 'y, d']) AS search_text, * FROM film_general_info)
WHERE list_bool_or([contains(fold(field), fold(search_text))
                    FOR field IN [title, original_title, CAST(year AS VARCHAR), country, genres, directors, duration]])
