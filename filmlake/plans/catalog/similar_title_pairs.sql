-- All true pairs, of which the search for near duplicates may miss a very few.
WITH titled AS (
    SELECT film_id, year, runtime_min,
           list_distinct([substr(lower(original_name), start, 3) FOR start IN range(1, length(original_name) - 1)]) AS trigrams
    FROM films WHERE length(original_name) >= 3
)
SELECT a.film_id AS film_a, b.film_id AS film_b,
       len(list_intersect(a.trigrams, b.trigrams)) / len(list_distinct(a.trigrams || b.trigrams)) AS similarity
FROM titled AS a JOIN titled AS b ON a.year = b.year AND abs(a.runtime_min - b.runtime_min) <= 2 AND a.film_id < b.film_id
WHERE similarity >= 0.7
