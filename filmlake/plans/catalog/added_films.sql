WITH parsed AS (
    SELECT DISTINCT line_id, coalesce(name, original_name) AS name, original_name,
           try_cast(regexp_extract(year, '^ *([0-9]+) *$', 1) AS INTEGER) AS year, country,
           try_cast(regexp_extract(runtime_min, '^ *([0-9]+) *$', 1) AS INTEGER) AS runtime_min
    FROM film_feed
), accepted AS (
    SELECT * FROM parsed
    ANTI JOIN films ON fold(films.original_name) = fold(parsed.original_name)
                   AND films.year = parsed.year AND films.runtime_min = parsed.runtime_min
    WHERE length(name) <= 120 AND length(original_name) <= 120 AND length(country) <= 100
      AND year BETWEEN 1901 AND 2155 AND runtime_min IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY fold(original_name), year, runtime_min)
)
SELECT line_id, (SELECT coalesce(max(id), 0) FROM films) + position AS id,
       printf('ff%08d', (SELECT coalesce(max(id), 0) FROM films) + position) AS film_id,
       name, original_name, year, country, runtime_min
FROM (SELECT *, row_number() OVER (ORDER BY line_id) AS position FROM accepted)
