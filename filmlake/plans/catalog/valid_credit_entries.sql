-- uses: added_film_lines
SELECT line_id, CAST(entry_no AS INTEGER) AS entry_no, film_id, credit.name_rus, credit.name_eng,
       try_cast(regexp_extract(credit.birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS birthday,
       credit.birth_place, credit.imdb_reference, credit.role_in_team, credit.role_in_film
FROM (SELECT line_id, film_id, unnest(credits) AS credit, generate_subscripts(credits, 1) AS entry_no FROM added_film_lines)
WHERE length(credit.name_rus) <= 120 AND length(credit.name_eng) <= 120
  AND coalesce(length(credit.birth_place), 0) <= 160 AND coalesce(length(credit.imdb_reference), 0) <= 10
