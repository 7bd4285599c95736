-- uses: added_film_lines
SELECT film_id, age_rating, upper(mpaa_rating) AS mpaa_rating, description, logline, studio, amount AS budget,
       'USD' AS budget_currency,
       try_cast(regexp_extract(int_premier_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS int_premier_date,
       try_cast(regexp_extract(digital_release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS digital_release_date,
       imdb_reference
FROM (SELECT *, try_cast(regexp_extract(budget, '^ *([0-9]+) *$', 1) AS BIGINT) AS amount,
             min(line_id) OVER (PARTITION BY imdb_reference) AS first_line
      FROM added_film_lines ANTI JOIN details USING (imdb_reference)) AS fed
WHERE coalesce(fed.age_rating IN ('0+', '6+', '12+', '16+', '18+'), true)
  AND coalesce(upper(fed.mpaa_rating) IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'NR'), true)
  AND (fed.budget IS NULL OR amount IS NOT NULL)
  AND coalesce(length(studio) <= 150, true)
  AND (imdb_reference IS NULL OR length(imdb_reference) <= 10 AND line_id = first_line)
