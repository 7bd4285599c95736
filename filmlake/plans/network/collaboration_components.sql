-- uses: distinct_credits
WITH RECURSIVE labels(person_id, component_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM distinct_credits
    UNION ALL
    SELECT colleague.person_id, min(labels.component_id)
    FROM labels
    JOIN distinct_credits AS own ON own.person_id = labels.person_id
    JOIN distinct_credits AS colleague ON colleague.film_id = own.film_id
    JOIN recurring.labels AS held ON held.person_id = colleague.person_id
    WHERE labels.component_id < held.component_id
    GROUP BY colleague.person_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
