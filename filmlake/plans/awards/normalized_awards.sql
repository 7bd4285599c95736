SELECT event_id, event_name,
       if(awards.category_name IS NULL, event_name || ' - ' || awards.award_name, awards.award_name) AS award_name,
       coalesce(awards.category_name, awards.award_name) AS category_name, year, name, const,
       CASE lower(awards.is_winner) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS is_winner,
       CASE lower(awards.is_primary) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS is_primary,
       if(lower(awards.is_winner) = 'true', 'Winner', 'Nominee') AS award_result
FROM awards
WHERE awards.award_name IS NOT NULL
