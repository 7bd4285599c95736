WITH entries AS (
    SELECT *, fold(name) AS key
    FROM (SELECT line_id, imdb_reference, unnest(collections) AS name, generate_subscripts(collections, 1) AS entry_no FROM film_feed)
    WHERE name IS NOT NULL
), numbered AS (
    SELECT key, name, row_number() OVER (ORDER BY line_id, entry_no) AS id
    FROM (SELECT DISTINCT ON (key) * FROM entries ORDER BY line_id, entry_no)
)
SELECT printf('cc%08d', id) AS collection_id, id, name, film_id
FROM numbered
LEFT JOIN (SELECT DISTINCT key, film_id FROM entries JOIN details USING (imdb_reference) SEMI JOIN films USING (film_id)) USING (key)
