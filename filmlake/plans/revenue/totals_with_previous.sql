-- uses: monthly_totals
SELECT this.*, earlier.running_total AS previous_total
FROM monthly_totals AS this
LEFT JOIN monthly_totals AS earlier
  ON earlier.film_id = this.film_id AND earlier.country = this.country
 AND earlier.year = this.year AND earlier.month = this.month - 1
