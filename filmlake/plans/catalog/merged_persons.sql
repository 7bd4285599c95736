WITH RECURSIVE links AS (
    SELECT a.person_id AS a, b.person_id AS b FROM persons AS a JOIN persons AS b USING (imdb_reference)
    UNION
    SELECT a.person_id, b.person_id FROM persons AS a JOIN persons AS b ON fold(a.name_rus) = fold(b.name_rus) AND a.birthday = b.birthday
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS person_id, min(b) AS survivor_id, count(*) AS group_size,
       (SELECT count(*) FROM filmography WHERE filmography.person_id = a) AS moved_credits,
       (SELECT count(*) FROM nominations WHERE nominations.person_id = a) AS moved_nominations
FROM reach
GROUP BY a
HAVING min(b) <> a
