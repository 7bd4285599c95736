WITH checked AS (
    SELECT DISTINCT fed.*,
           CASE WHEN film_id IS NULL OR year IS NULL OR award_id IS NULL THEN 'missing'
                WHEN year NOT BETWEEN 1901 AND 2155 OR lower(fed.award_result) NOT IN ('nominee', 'winner') THEN 'invalid'
                WHEN film_id NOT IN (SELECT film_id FROM films) OR award_id NOT IN (SELECT event_id FROM award_categories)
                     OR person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons) THEN 'orphan'
                WHEN stored.id IS NOT NULL THEN 'duplicate' END AS fault
    FROM nomination_feed AS fed LEFT JOIN nominations AS stored USING (film_id, year, award_id, person_id)
), decided AS (
    SELECT *, coalesce(fault, if(person_id IS NOT NULL AND line_id > min(line_id) OVER same_key, 'duplicate', 'added')) AS outcome
    FROM checked
    WINDOW same_key AS (PARTITION BY fault, film_id, year, award_id, person_id)
), numbered AS (
    SELECT *, if(outcome = 'added', (SELECT coalesce(max(id), 0) FROM nominations)
                                    + row_number() OVER (PARTITION BY outcome ORDER BY line_id), NULL) AS id
    FROM decided
)
SELECT line_id, outcome, id, printf('ec%08d', id) AS nomination_id, film_id, year, award_id,
       if(outcome = 'added', upper(award_result[1]) || lower(award_result[2:]), NULL) AS award_result, person_id
FROM numbered
