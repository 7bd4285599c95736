-- uses: fed_nominations, appended_nominations
WITH emptied AS (
    SELECT film_id FROM films WHERE year = 2024
), remaining AS (
    SELECT id FROM (SELECT id, film_id FROM nominations UNION ALL SELECT id, film_id FROM appended_nominations)
    ANTI JOIN emptied USING (film_id)
), accepted AS (
    SELECT * FROM fed_nominations SEMI JOIN emptied USING (film_id)
    QUALIFY person_id IS NULL OR award_result = max(award_result) OVER (PARTITION BY film_id, year, award_id, person_id)
)
SELECT * EXCLUDE (award_id, same_year),
       (SELECT coalesce(max(id), 0) FROM remaining)
       + row_number() OVER (ORDER BY film_id, year, award_id, award_result, person_id NULLS FIRST) AS id
FROM accepted
