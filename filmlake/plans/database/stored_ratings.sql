SELECT film_id, imdb, rotten_tomatoes, metacritic FROM details WHERE coalesce(imdb, rotten_tomatoes, metacritic) IS NOT NULL
