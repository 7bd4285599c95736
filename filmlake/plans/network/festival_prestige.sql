WITH RECURSIVE named AS (
    SELECT event_id, min(event_name) OVER (PARTITION BY fold(event_name)) AS event_name FROM award_categories
), picks AS (
    SELECT DISTINCT event_name, film_id FROM nominations JOIN named ON event_id = award_id
), scores(step, event_name, film_count, prestige) AS (
    SELECT 0, event_name, count(*), CAST(1 AS DOUBLE) FROM picks GROUP BY event_name
    UNION ALL
    SELECT step + 1, event_name, count(*), avg(acclaim) / max(avg(acclaim)) OVER ()
    FROM picks
    JOIN (SELECT step, film_id, sum(prestige) AS acclaim FROM scores JOIN picks USING (event_name) WHERE step < 10 GROUP BY ALL) USING (film_id)
    GROUP BY step, event_name
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
