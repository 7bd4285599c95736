SELECT DISTINCT ON (key) [fold(event_name), fold(event_award_name), fold(category)] AS key,
       event_name, event_award_name, category, id, event_id
FROM award_categories
WHERE event_award_name IS NOT NULL
ORDER BY event_id
