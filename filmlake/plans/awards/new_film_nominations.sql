-- uses: unloaded_nominations
SELECT * EXCLUDE (award_id, person_id, same_year) FROM unloaded_nominations WHERE person_id IS NULL
