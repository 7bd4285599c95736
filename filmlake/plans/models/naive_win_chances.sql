-- The held-out nominations, all with the same chance.
SELECT nomination_id, film_id, award_result ILIKE 'winner' AS won, 0.5 AS naive
FROM nominations
WHERE year >= 2025 AND lower(award_result) IN ('winner', 'nominee')
