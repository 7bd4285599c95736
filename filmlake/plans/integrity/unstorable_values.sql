WITH rules(column_name, kind, low, high) AS (
    VALUES ('name', 'text', 0, 120), ('original_name', 'text', 0, 120), ('country', 'text', 0, 100),
           ('studio', 'text', 0, 150), ('imdb_reference', 'text', 0, 10),
           ('int_premier_date', 'date', 0, 0), ('digital_release_date', 'date', 0, 0),
           ('year', 'whole', 1901, 2155), ('runtime_min', 'whole', 0, 2147483647), ('budget', 'whole', 0, 9223372036854775807),
           ('imdb', 'fraction', 0, 10), ('rotten_tomatoes', 'whole', 0, 100), ('metacritic', 'whole', 0, 100)
), cells AS (
    UNPIVOT (SELECT DISTINCT * EXCLUDE (received_at, genres, collections, credits) FROM film_feed)
    ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE raw_value
)
SELECT line_id, column_name, raw_value,
       CASE WHEN kind = 'text' THEN if(length(raw_value) > high, 'length', NULL)
            WHEN kind = 'date' THEN if(try_cast(regexp_extract(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) IS NULL, 'type', NULL)
            WHEN NOT regexp_full_match(raw_value, if(kind = 'whole', ' *-?[0-9]+ *', ' *-?[0-9]+(\.[0-9]+)? *')) THEN 'type'
            WHEN NOT coalesce(try_cast(raw_value AS DECIMAL(38, 18)) BETWEEN low AND high, false) THEN 'range' END AS reason
FROM cells JOIN rules USING (column_name)
WHERE reason IS NOT NULL
