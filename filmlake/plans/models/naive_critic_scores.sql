-- The held-out and the missing scores, predicted by the training mean.
SELECT film_id, metacritic, avg(metacritic) FILTER (year < 2025) OVER () AS naive
FROM details JOIN films USING (film_id)
QUALIFY year >= 2025 OR metacritic IS NULL
