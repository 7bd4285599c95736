-- The nominations that the import finds after a catalogue load, whose new films and people it then knows.
-- uses: added_details, added_persons, added_credits, keyed_award_rows
WITH titles AS (
    SELECT DISTINCT film_id, year, award_id, award_result, is_winner, is_primary
    FROM keyed_award_rows JOIN (FROM details UNION ALL BY NAME FROM added_details) ON imdb_reference = const
    WHERE year IS NOT NULL
), fed AS (
    SELECT film_id, year, award_id, award_result, NULL AS person_id FROM titles WHERE is_primary = 'True'
    UNION
    SELECT film_id, titles.year, titles.award_id, titles.award_result, person_id
    FROM titles
    JOIN (FROM filmography UNION ALL BY NAME FROM added_credits) USING (film_id)
    JOIN (FROM persons UNION ALL BY NAME FROM added_persons) USING (person_id)
    JOIN keyed_award_rows AS named ON const = imdb_reference AND named.award_id = titles.award_id AND named.is_winner = titles.is_winner
    WHERE titles.is_primary = 'False'
)
SELECT *, person_id IS NOT NULL
          AND (award_result < max(award_result) OVER (PARTITION BY film_id, year, award_id, person_id)
               OR EXISTS (SELECT 1 FROM nominations AS stored WHERE stored.film_id = fed.film_id AND stored.year = fed.year
                                                                AND stored.award_id = fed.award_id AND stored.person_id = fed.person_id))
          AS is_duplicate
FROM fed
WHERE NOT EXISTS (SELECT 1 FROM nominations AS stored
                  WHERE (stored.film_id, stored.year, stored.award_id) = (fed.film_id, fed.year, fed.award_id)
                    AND coalesce(lower(stored.award_result) = lower(fed.award_result), true))
