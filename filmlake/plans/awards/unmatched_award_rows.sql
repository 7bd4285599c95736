SELECT reason, const, min(name) AS name, count(*) AS row_count, count(*) FILTER (lower(is_winner) = 'true') AS winner_rows
FROM (SELECT *,
             CASE WHEN award_name IS NULL THEN 'no_award'
                  WHEN event_name IS NULL THEN 'no_festival'
                  WHEN const IS NULL THEN 'no_reference'
                  WHEN lower(is_title) = 'true' AND NOT EXISTS (SELECT 1 FROM details WHERE imdb_reference = const) THEN 'unknown_title'
                  WHEN lower(is_person) = 'true' AND NOT EXISTS (SELECT 1 FROM persons WHERE imdb_reference = const) THEN 'unknown_person'
                  WHEN lower(is_title) = 'true' AND year IS NULL THEN 'no_year' END AS reason
      FROM awards)
WHERE reason IS NOT NULL
GROUP BY reason, const
