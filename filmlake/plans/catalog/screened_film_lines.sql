SELECT line_id, title AS name, original_name, if(number BETWEEN 1901 AND 2155, number, NULL) AS year, country, minutes AS runtime_min,
       CASE WHEN title IS NULL THEN 'missing name'
            WHEN original_name IS NULL THEN 'missing original_name'
            WHEN fed.year IS NULL THEN 'missing year'
            WHEN country IS NULL THEN 'missing country'
            WHEN fed.runtime_min IS NULL THEN 'missing runtime_min'
            WHEN length(title) > 120 THEN 'overlong name'
            WHEN length(original_name) > 120 THEN 'overlong original_name'
            WHEN coalesce(number, 0) NOT BETWEEN 1901 AND 2155 THEN 'invalid year'
            WHEN length(country) > 100 THEN 'overlong country'
            WHEN minutes IS NULL THEN 'invalid runtime_min' END AS reason
FROM (SELECT DISTINCT *, coalesce(name, original_name) AS title,
             try_cast(regexp_extract(year, '^ *([0-9]+) *$', 1) AS INTEGER) AS number,
             try_cast(regexp_extract(runtime_min, '^ *([0-9]+) *$', 1) AS INTEGER) AS minutes
      FROM film_feed) AS fed
