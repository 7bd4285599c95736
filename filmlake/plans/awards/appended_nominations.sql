-- uses: unloaded_nominations
WITH accepted AS (
    SELECT * EXCLUDE (same_year) FROM unloaded_nominations ANTI JOIN nominations USING (film_id, year, award_id, person_id)
    QUALIFY person_id IS NULL OR award_result = max(award_result) OVER (PARTITION BY film_id, year, award_id, person_id)
)
SELECT *, printf('ec%08d', id) AS nomination_id
FROM (SELECT *, (SELECT coalesce(max(id), 0) FROM nominations)
                + row_number() OVER (ORDER BY film_id, year, award_id, award_result, person_id NULLS FIRST) AS id
      FROM accepted)
