-- Every nomination that the feed holds, stored or not; same_year tells if person and title agree in it.
-- uses: keyed_award_rows
WITH titles AS (
    SELECT keyed_award_rows.*, film_id FROM keyed_award_rows JOIN details ON imdb_reference = const WHERE year IS NOT NULL
)
SELECT DISTINCT film_id, year, award_id, event_name, event_award_name, category, award_result, NULL AS person_id, NULL AS same_year
FROM titles WHERE is_primary = 'True'
UNION ALL
SELECT film_id, year, award_id, event_name, event_award_name, category, award_result, person_id, bool_or(named_in = year)
FROM titles
JOIN (SELECT film_id, person_id, imdb_reference AS nominee FROM filmography JOIN persons USING (person_id)) USING (film_id)
JOIN (SELECT award_id, is_winner, const AS nominee, year AS named_in FROM keyed_award_rows) USING (award_id, is_winner, nominee)
WHERE is_primary = 'False'
GROUP BY ALL
