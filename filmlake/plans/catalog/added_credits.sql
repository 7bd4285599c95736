-- uses: valid_credit_entries, added_persons
SELECT (SELECT coalesce(max(id), 0) FROM filmography) + row_number() OVER (ORDER BY line_id, entry_no) AS id, film_id,
       coalesce(
           (SELECT min(person_id) FROM persons AS p WHERE fold(p.name_rus) = fold(e.name_rus) AND p.birthday = e.birthday),
           (SELECT min(person_id) FROM added_persons AS p WHERE fold(p.name_rus) = fold(e.name_rus) AND p.birthday = e.birthday),
           (SELECT min(person_id) FROM added_persons AS p WHERE p.line_id = e.line_id AND p.entry_no = e.entry_no)) AS person_id,
       role_in_team, role_in_film
FROM valid_credit_entries AS e
