-- uses: distinct_credits
WITH RECURSIVE reached(person_id, distance) USING KEY (person_id) AS (
    (SELECT person_id, 0 FROM distinct_credits GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT colleague.person_id, reached.distance + 1
    FROM reached
    JOIN distinct_credits AS own ON own.person_id = reached.person_id
    JOIN distinct_credits AS colleague ON colleague.film_id = own.film_id
    WHERE colleague.person_id NOT IN (SELECT person_id FROM recurring.reached)
)
SELECT * FROM (SELECT DISTINCT person_id FROM distinct_credits) LEFT JOIN reached USING (person_id)
