WITH reported AS (
    SELECT upper(country) AS country, date, CAST(sum(gross_profit) AS BIGINT) AS takings, count(DISTINCT film_id) AS films
    FROM revenue_reports WHERE date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT country, date, coalesce(takings, 0) AS gross, coalesce(films, 0) AS film_count
    FROM (SELECT country, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM reported GROUP BY country)
    LEFT JOIN reported USING (country, date)
)
SELECT this.*,
       CAST(sum(this.gross) OVER (PARTITION BY this.country ORDER BY this.date RANGE INTERVAL 27 DAYS PRECEDING) AS BIGINT) AS gross_28d,
       earlier.gross AS gross_year_ago
FROM days AS this LEFT JOIN days AS earlier ON earlier.country = this.country AND earlier.date = this.date - 364
