WITH gaps AS (
    SELECT 'film_feed' AS feed, line_id,
           unnest([if(name IS NULL AND original_name IS NULL, 'name', NULL), if(original_name IS NULL, 'original_name', NULL),
                   if(year IS NULL, 'year', NULL), if(country IS NULL, 'country', NULL),
                   if(runtime_min IS NULL, 'runtime_min', NULL)]) AS column_name
    FROM film_feed
    UNION
    SELECT 'revenue_feed', line_id,
           unnest([if(op = 'insert' AND film_id IS NULL, 'film_id', NULL), if(op = 'insert' AND country IS NULL, 'country', NULL),
                   if(op = 'update' AND id IS NULL, 'id', NULL), if(op = 'update' AND year IS NULL, 'year', NULL),
                   if(op = 'update' AND week IS NULL, 'week', NULL), if(gross_profit IS NULL, 'gross_profit', NULL),
                   if(gross_up_to_date IS NULL, 'gross_up_to_date', NULL)])
    FROM revenue_feed WHERE op IN ('insert', 'update')
)
SELECT * FROM gaps WHERE column_name IS NOT NULL
