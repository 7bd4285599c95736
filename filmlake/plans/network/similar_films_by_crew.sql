-- uses: distinct_credits
WITH crews AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM distinct_credits)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_people, count(*) / (a.size + b.size - count(*)) AS similarity
FROM crews AS a JOIN crews AS b ON a.person_id = b.person_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING shared_people >= 3 AND similarity >= 0.5
