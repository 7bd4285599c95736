-- uses: completed_insert_lines
SELECT *
FROM completed_insert_lines
WHERE film_id IN (SELECT film_id FROM films) AND country IS NOT NULL
  AND gross_profit >= 0 AND gross_up_to_date >= 0 AND coalesce(screens, 0) >= 0
  AND year BETWEEN 1901 AND 2155 AND week BETWEEN 0 AND 65535 AND coalesce(days_in_theaters, 0) BETWEEN 0 AND 65535
