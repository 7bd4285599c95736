-- uses: first_stored_categories
WITH triples AS (
    SELECT *, [fold(event_name), fold(event_award_name), fold(category)] AS key
    FROM (SELECT DISTINCT event_name, award_name AS event_award_name, coalesce(category_name, award_name) AS category FROM awards)
)
SELECT event_name, event_award_name, category,
       CASE WHEN event_name IS NULL OR category IS NULL THEN 'missing'
            WHEN event_award_name IS NULL THEN 'added'
            WHEN row_number() OVER (PARTITION BY key ORDER BY event_name, event_award_name, category) > 1
              OR key IN (SELECT key FROM first_stored_categories) THEN 'duplicate'
            ELSE 'added' END AS outcome
FROM triples
