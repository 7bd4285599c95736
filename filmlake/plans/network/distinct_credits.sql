SELECT DISTINCT film_id, person_id FROM filmography
