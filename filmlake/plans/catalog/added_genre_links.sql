-- uses: added_film_lines
WITH entries AS (
    SELECT *, fold(name) AS key
    FROM (SELECT line_id, film_id, unnest(genres) AS name, generate_subscripts(genres, 1) AS entry_no FROM added_film_lines)
    WHERE name IS NOT NULL
), stored AS (
    SELECT DISTINCT ON (key) fold(name) AS key, id, name FROM genres ORDER BY id
), unseen AS (
    SELECT DISTINCT ON (key) * FROM entries ANTI JOIN stored USING (key) ORDER BY line_id, entry_no
), known AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL
    SELECT key, (SELECT coalesce(max(id), 0) FROM genres) + row_number() OVER (ORDER BY line_id, entry_no), name, true FROM unseen
)
SELECT DISTINCT film_id, id AS genre_id, known.name AS genre_name, is_new FROM entries JOIN known USING (key)
