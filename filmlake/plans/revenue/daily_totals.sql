WITH days AS (
    SELECT film_id, upper(country) AS country, date, max(gross_up_to_date) AS total, CAST(sum(gross_profit) AS BIGINT) AS takings
    FROM revenue_reports WHERE date IS NOT NULL GROUP BY ALL
)
SELECT this.film_id, this.country, this.date, earlier.date AS previous_date, this.total AS running_total,
       earlier.total AS previous_total, this.takings AS day_gross
FROM days AS this
ASOF LEFT JOIN days AS earlier ON earlier.film_id = this.film_id AND earlier.country = this.country AND this.date > earlier.date
