SELECT * FROM filmography SEMI JOIN films USING (film_id) SEMI JOIN persons USING (person_id)
WHERE coalesce(length(role_in_team), 0) <= 120 AND coalesce(length(role_in_film), 0) <= 150
