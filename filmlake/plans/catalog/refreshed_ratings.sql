-- uses: latest_scores
SELECT film_id, coalesce(fed.imdb, stored.imdb) AS imdb,
       coalesce(fed.rotten_tomatoes, stored.rotten_tomatoes) AS rotten_tomatoes,
       coalesce(fed.metacritic, stored.metacritic) AS metacritic,
       CASE WHEN coalesce(stored.imdb, stored.rotten_tomatoes, stored.metacritic) IS NULL THEN 'inserted'
            WHEN coalesce(fed.imdb, stored.imdb) IS DISTINCT FROM stored.imdb
              OR coalesce(fed.rotten_tomatoes, stored.rotten_tomatoes) IS DISTINCT FROM stored.rotten_tomatoes
              OR coalesce(fed.metacritic, stored.metacritic) IS DISTINCT FROM stored.metacritic THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM details AS stored LEFT JOIN latest_scores AS fed USING (imdb_reference)
WHERE last_line_id IS NOT NULL OR coalesce(stored.imdb, stored.rotten_tomatoes, stored.metacritic) IS NOT NULL
