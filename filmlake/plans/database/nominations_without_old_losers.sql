SELECT * FROM nominations WHERE year >= 2022 OR (award_result ILIKE 'nominee') IS NOT TRUE
