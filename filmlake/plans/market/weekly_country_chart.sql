WITH placed AS (
    SELECT country, year, week,
           CAST(row_number() OVER (PARTITION BY country, year, week ORDER BY gross DESC, film_id) AS INTEGER) AS place, film_id, gross
    FROM (SELECT upper(country) AS country, year, week, film_id, CAST(sum(gross_profit) AS BIGINT) AS gross
          FROM revenue_reports GROUP BY ALL)
)
SELECT this.*, earlier.place AS previous_place, earlier.gross AS previous_gross
FROM placed AS this
LEFT JOIN placed AS earlier
  ON earlier.country = this.country AND earlier.year = this.year AND earlier.week = this.week - 1 AND earlier.film_id = this.film_id
WHERE this.place <= 10
