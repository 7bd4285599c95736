-- uses: distinct_credits
WITH RECURSIVE weighted AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS film_count, count(*) OVER (PARTITION BY film_id) AS crew,
           count(DISTINCT person_id) OVER () AS people
    FROM distinct_credits
), scores(step, person_id, film_count, influence) AS (
    SELECT DISTINCT 0, person_id, film_count, 1 / people FROM weighted
    UNION ALL
    SELECT step + 1, receiver.person_id, receiver.film_count,
           0.15 / receiver.people + 0.85 * sum(influence / sender.film_count / sender.crew)
    FROM scores
    JOIN weighted AS sender ON sender.person_id = scores.person_id
    JOIN weighted AS receiver ON receiver.film_id = sender.film_id
    WHERE step < 10
    GROUP BY step, receiver.person_id, receiver.film_count, receiver.people
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
