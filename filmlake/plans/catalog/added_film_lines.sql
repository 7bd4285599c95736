-- uses: added_films
SELECT DISTINCT film_feed.*, film_id FROM film_feed JOIN added_films USING (line_id)
