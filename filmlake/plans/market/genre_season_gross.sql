-- uses: monthly_gross
SELECT genre_id, name AS genre_name,
       CAST(sum(monthly_gross) FILTER (month IN (12, 1, 2)) AS BIGINT) AS winter,
       CAST(sum(monthly_gross) FILTER (month BETWEEN 3 AND 5) AS BIGINT) AS spring,
       CAST(sum(monthly_gross) FILTER (month BETWEEN 6 AND 8) AS BIGINT) AS summer,
       CAST(sum(monthly_gross) FILTER (month BETWEEN 9 AND 11) AS BIGINT) AS autumn
FROM monthly_gross AS months JOIN (SELECT DISTINCT * FROM films_genre) USING (film_id) JOIN genres ON genres.id = genre_id
WHERE year BETWEEN 2022 AND 2026 AND month IS NOT NULL AND monthly_gross IS NOT NULL
GROUP BY ALL
