SELECT year, if(is_winner ILIKE 'true', 'Winner', 'Nominee') AS award_result, count(*) AS row_count
FROM awards WHERE lower(is_primary) = 'true' GROUP BY ALL
