-- uses: film_gross
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY score_name ORDER BY score) + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS score_rank,
           rank() OVER (PARTITION BY score_name ORDER BY gross) + (count(*) OVER (PARTITION BY score_name, gross) - 1) / 2 AS gross_rank
    FROM (SELECT unnest(['imdb', 'rotten_tomatoes', 'metacritic']) AS score_name, unnest([imdb, rotten_tomatoes, metacritic]) AS score, gross
          FROM details JOIN film_gross USING (film_id))
    WHERE gross > 0 AND score IS NOT NULL
)
SELECT score_name, count(gross) AS film_count,
       nullif(corr(score, ln(gross)), 'NaN') AS pearson, nullif(corr(score_rank, gross_rank), 'NaN') AS spearman
FROM unnest(['imdb', 'rotten_tomatoes', 'metacritic']) AS names(score_name) LEFT JOIN ranked USING (score_name)
GROUP BY score_name
