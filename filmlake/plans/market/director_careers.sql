-- uses: film_gross
SELECT person_id, name_rus, count(*) AS film_count, min(year) AS first_year, max(year) AS last_year,
       CAST(sum(gross) AS BIGINT) AS total_gross, avg(imdb) AS mean_imdb,
       first(film_id ORDER BY gross DESC, film_id) FILTER (gross IS NOT NULL) AS top_film_id
FROM (SELECT DISTINCT film_id, person_id FROM filmography WHERE fold(role_in_team) = 'режиссер')
JOIN persons USING (person_id) JOIN films USING (film_id) LEFT JOIN details USING (film_id) LEFT JOIN film_gross USING (film_id)
GROUP BY person_id, name_rus
