-- Ingest comes after the catalogue load in a whole run, so reports of the new films are accepted too.
-- uses: added_films, completed_insert_lines
SELECT * FROM completed_insert_lines
WHERE film_id IN (SELECT film_id FROM films UNION ALL SELECT film_id FROM added_films)
      AND gross_profit >= 0 AND gross_up_to_date >= 0 AND coalesce(screens, 0) >= 0
      AND year BETWEEN 1901 AND 2155 AND week BETWEEN 0 AND 65535 AND coalesce(days_in_theaters, 0) BETWEEN 0 AND 65535
      AND length(country) <= 100 AND coalesce(length(city), 0) <= 100 AND coalesce(length(date_comment), 0) <= 255
      AND coalesce(screens, 0) <= 4294967295 AND (id IS NULL OR id NOT IN (SELECT id FROM revenue_reports))
QUALIFY id IS NULL OR line_id = min(line_id) OVER (PARTITION BY id)
