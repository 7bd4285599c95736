-- uses: valid_credit_entries
WITH accepted AS (
    SELECT * FROM valid_credit_entries AS entries
    ANTI JOIN persons ON fold(persons.name_rus) = fold(entries.name_rus) AND persons.birthday = entries.birthday
    QUALIFY birthday IS NULL OR row_number() OVER (PARTITION BY fold(name_rus), birthday ORDER BY line_id, entry_no) = 1
)
SELECT line_id, entry_no, id, printf('pp%08d', id) AS person_id, name_rus, name_eng, birthday, birth_place, imdb_reference
FROM (SELECT *, (SELECT coalesce(max(id), 0) FROM persons) + row_number() OVER (ORDER BY line_id, entry_no) AS id FROM accepted)
