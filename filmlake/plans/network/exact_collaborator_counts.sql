SELECT own.person_id, count(DISTINCT film_id) AS film_count, count(DISTINCT other.person_id) - 1 AS collaborator_count
FROM filmography AS own JOIN filmography AS other USING (film_id)
GROUP BY ALL
