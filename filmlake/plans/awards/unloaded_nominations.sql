-- uses: fed_nominations
SELECT * FROM fed_nominations AS fed
WHERE NOT EXISTS (SELECT 1 FROM nominations AS stored
                  WHERE (stored.film_id, stored.year, stored.award_id) = (fed.film_id, fed.year, fed.award_id)
                    AND coalesce(lower(stored.award_result) = lower(fed.award_result), true))
