-- uses: filed_weeks
WITH totals AS (
    SELECT film_id, upper(country) AS country, date_trunc('month', tuesday) AS start,
           CAST(sum(gross_profit) AS BIGINT) AS takings, max(gross_up_to_date) AS total
    FROM revenue_reports JOIN filed_weeks USING (year, week)
    GROUP BY ALL
)
SELECT this.film_id, this.country, CAST(year(this.start) AS INTEGER) AS year, CAST(month(this.start) AS INTEGER) AS month,
       if(this.total < earlier.total, this.takings, this.total - coalesce(earlier.total, 0)) AS monthly_gross
FROM totals AS this
ASOF LEFT JOIN totals AS earlier
  ON earlier.film_id = this.film_id AND earlier.country = this.country AND this.start > earlier.start
