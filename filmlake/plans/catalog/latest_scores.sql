WITH parsed AS (
    SELECT line_id, imdb_reference,
           try_cast(regexp_extract(imdb, '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(38, 30)) AS audience,
           try_cast(regexp_extract(rotten_tomatoes, '^ *([0-9]+) *$', 1) AS SMALLINT) AS reviews,
           try_cast(regexp_extract(metacritic, '^ *([0-9]+) *$', 1) AS SMALLINT) AS critics
    FROM film_feed
)
SELECT imdb_reference,
       CAST(round(arg_max(audience, line_id) FILTER (audience <= 10), 1) AS DECIMAL(3, 1)) AS imdb,
       CAST(arg_max(reviews, line_id) FILTER (reviews <= 100) AS SMALLINT) AS rotten_tomatoes,
       CAST(arg_max(critics, line_id) FILTER (critics <= 100) AS SMALLINT) AS metacritic,
       max(line_id) AS last_line_id
FROM parsed
WHERE imdb_reference IS NOT NULL AND (audience <= 10 OR reviews <= 100 OR critics <= 100)
GROUP BY imdb_reference
