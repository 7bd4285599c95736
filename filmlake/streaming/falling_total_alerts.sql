WITH lines AS (
    SELECT DISTINCT line_id, film_id, upper(country) AS country, date, gross_up_to_date FROM revenue_feed WHERE op = 'insert'
)
SELECT * FROM lines AS this
WHERE EXISTS (SELECT 1 FROM lines AS earlier
              WHERE earlier.film_id = this.film_id AND earlier.country = this.country
                AND earlier.date < this.date AND earlier.gross_up_to_date > this.gross_up_to_date)
