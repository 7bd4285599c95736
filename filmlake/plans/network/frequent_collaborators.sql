-- uses: distinct_credits
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_films, min(year) AS first_year, max(year) AS last_year
FROM distinct_credits AS a JOIN distinct_credits AS b USING (film_id) JOIN films USING (film_id)
WHERE a.person_id < b.person_id
GROUP BY ALL
HAVING count(*) >= 3
