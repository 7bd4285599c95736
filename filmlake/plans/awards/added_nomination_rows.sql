-- uses: appended_nominations
SELECT nomination_id, id, film_id, year, award_id, award_result, person_id FROM appended_nominations
